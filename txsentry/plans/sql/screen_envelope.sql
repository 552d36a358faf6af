-- Envelope of the trailing screen (as_of 2025-01-01, 30d, min_a 1, min_b 1, no C ceiling, newest 1000).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
m AS (SELECT * FROM tx WHERE posted AND t >= TIMESTAMP '2024-12-02 00:00:00'),
lm AS (SELECT * FROM m WHERE amount >= 50000),
a AS (
  SELECT o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_a
  FROM lm o JOIN lm i ON i.receiver_account_id = o.sender_account_id
   AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND GROUP BY 1
),
b AS (
  SELECT o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_b
  FROM lm o JOIN lg l ON l.account_id = o.sender_account_id
   AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND GROUP BY 1
),
c AS (SELECT receiver_account_id AS account_id, sum(amount) AS metric_c FROM m GROUP BY 1),
s AS (
  SELECT lw.*,
         CAST(coalesce(a.metric_a, 0) AS BIGINT) AS metric_a,
         CAST(coalesce(b.metric_b, 0) AS BIGINT) AS metric_b,
         CAST(coalesce(c.metric_c, 0) AS DECIMAL(25,2)) AS metric_c
  FROM lw
  LEFT JOIN a ON a.account_id = lw.sender_account_id
  LEFT JOIN b ON b.account_id = lw.sender_account_id
  LEFT JOIN c ON c.account_id = lw.receiver_account_id
),
screen AS (
SELECT s.id AS transaction_id, s.t AS transaction_time, s.amount, s.description,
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
WHERE s.metric_a >= 1 AND s.metric_b >= 1
ORDER BY transaction_time DESC, amount DESC, transaction_id
LIMIT 1000
)
SELECT 'success' AS status, '30d' AS time_range,
       struct_pack(min_metric_a := CAST(1 AS INTEGER), min_metric_b := CAST(1 AS INTEGER),
                   max_metric_c := CAST(NULL AS INTEGER)) AS criteria,
       CAST(count(*) OVER () AS BIGINT) AS total_count,
       CAST(row_number() OVER (ORDER BY transaction_time DESC, amount DESC, transaction_id) AS BIGINT) AS position,
       transaction_id, transaction_time, amount, description,
       struct_pack(account_id := victim_account_id, name := victim_name, phone := victim_phone,
                   email := victim_email, type := victim_type) AS victim_account,
       struct_pack(account_id := suspicious_account_id, name := suspicious_name, phone := suspicious_phone,
                   email := suspicious_email, type := suspicious_type) AS suspicious_account,
       struct_pack(metric_a := metric_a, metric_b := metric_b, metric_c := metric_c) AS risk_metrics,
       risk_level
FROM screen
ORDER BY transaction_time DESC, amount DESC, transaction_id
