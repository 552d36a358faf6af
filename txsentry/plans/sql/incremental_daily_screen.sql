-- One canonical screen per UTC day D (as_of D + 1 day, 24h, min_a 1, min_b 1, no C ceiling).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT *, CAST(t AS DATE) AS screen_date FROM tx WHERE posted AND amount >= 50000 AND t IS NOT NULL),
a AS (
  SELECT o.screen_date, o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_a
  FROM lw o JOIN lw i ON i.screen_date = o.screen_date AND i.receiver_account_id = o.sender_account_id
   AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND
  GROUP BY 1, 2
),
b AS (
  SELECT o.screen_date, o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_b
  FROM lw o JOIN lg l ON l.account_id = o.sender_account_id AND CAST(l.t AS DATE) = o.screen_date
   AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND
  GROUP BY 1, 2
),
c AS (
  SELECT CAST(t AS DATE) AS screen_date, receiver_account_id AS account_id, sum(amount) AS metric_c
  FROM tx WHERE posted AND t IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT lw.*,
         CAST(coalesce(a.metric_a, 0) AS BIGINT) AS metric_a,
         CAST(coalesce(b.metric_b, 0) AS BIGINT) AS metric_b,
         CAST(coalesce(c.metric_c, 0) AS DECIMAL(25,2)) AS metric_c
  FROM lw
  LEFT JOIN a ON a.screen_date = lw.screen_date AND a.account_id = lw.sender_account_id
  LEFT JOIN b ON b.screen_date = lw.screen_date AND b.account_id = lw.sender_account_id
  LEFT JOIN c ON c.screen_date = lw.screen_date AND c.account_id = lw.receiver_account_id
  WHERE coalesce(a.metric_a, 0) >= 1 AND coalesce(b.metric_b, 0) >= 1
)
SELECT s.screen_date, s.id AS transaction_id, s.t AS transaction_time, s.amount, s.description,
       v.id AS victim_account_id, v.name AS victim_name, v.phone AS victim_phone,
       v.email AS victim_email, v.account_type AS victim_type,
       r.id AS suspicious_account_id, r.name AS suspicious_name, r.phone AS suspicious_phone,
       r.email AS suspicious_email, r.account_type AS suspicious_type,
       s.metric_a, s.metric_b, s.metric_c,
       CASE WHEN s.metric_a > 0 AND s.metric_b > 0 AND s.metric_c = 0 THEN 'HIGH'
            WHEN s.metric_a > 0 OR s.metric_b > 0 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM s
JOIN accounts v ON v.id = s.sender_account_id
JOIN accounts r ON r.id = s.receiver_account_id
