-- Every stored request as a canonical screen at its own time (nulls mean 1, 1, 0;
-- unknown periods 24 hours; max_c applied as given).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
req AS (
  SELECT request_id, date_trunc('second', requested_at AT TIME ZONE 'UTC') AS as_of,
         CASE lower(rtrim(time_range)) WHEN '24h' THEN 24 WHEN '3d' THEN 72 WHEN '7d' THEN 168
              WHEN '30d' THEN 720 WHEN '6m' THEN 4320 WHEN '1y' THEN 8760 ELSE 24 END AS hours,
         coalesce(min_metric_a, 1) AS min_a, coalesce(min_metric_b, 1) AS min_b,
         coalesce(max_metric_c, 0) AS max_c
  FROM screen_requests
),
rw AS (SELECT *, as_of - hours * INTERVAL 1 HOUR AS ws FROM req),
lw AS (
  SELECT r.request_id, r.ws, r.as_of, r.min_a, r.min_b, r.max_c, x.*
  FROM rw r JOIN tx x ON x.posted AND x.amount >= 50000 AND x.t >= r.ws AND x.t < r.as_of
),
a AS (
  SELECT o.request_id, o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_a
  FROM lw o JOIN lw i ON i.request_id = o.request_id AND i.receiver_account_id = o.sender_account_id
   AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND
  GROUP BY 1, 2
),
b AS (
  SELECT o.request_id, o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_b
  FROM lw o JOIN lg l ON l.account_id = o.sender_account_id AND l.t >= o.ws AND l.t < o.as_of
   AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND
  GROUP BY 1, 2
),
c AS (
  SELECT r.request_id, x.receiver_account_id AS account_id, sum(x.amount) AS metric_c
  FROM rw r JOIN tx x ON x.posted AND x.t >= r.ws AND x.t < r.as_of
  GROUP BY 1, 2
),
s AS (
  SELECT lw.*,
         CAST(coalesce(a.metric_a, 0) AS BIGINT) AS metric_a,
         CAST(coalesce(b.metric_b, 0) AS BIGINT) AS metric_b,
         CAST(coalesce(c.metric_c, 0) AS DECIMAL(25,2)) AS metric_c
  FROM lw
  LEFT JOIN a ON a.request_id = lw.request_id AND a.account_id = lw.sender_account_id
  LEFT JOIN b ON b.request_id = lw.request_id AND b.account_id = lw.sender_account_id
  LEFT JOIN c ON c.request_id = lw.request_id AND c.account_id = lw.receiver_account_id
  WHERE coalesce(a.metric_a, 0) >= lw.min_a AND coalesce(b.metric_b, 0) >= lw.min_b
    AND coalesce(c.metric_c, 0) <= lw.max_c
)
SELECT s.request_id, s.id AS transaction_id, s.t AS transaction_time, s.amount, s.description,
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
