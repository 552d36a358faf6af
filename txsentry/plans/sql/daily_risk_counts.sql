-- Per UTC day and risk level: rows and amount of the year's prior-inflow screen, filters off.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-01-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
lgw AS (SELECT * FROM lg WHERE t >= TIMESTAMP '2024-01-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
a AS (
  SELECT o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_a
  FROM lw o JOIN lw i ON i.receiver_account_id = o.sender_account_id
   AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND GROUP BY 1
),
b AS (
  SELECT o.sender_account_id AS account_id, count(DISTINCT o.id) AS metric_b
  FROM lw o JOIN lgw l ON l.account_id = o.sender_account_id
   AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND GROUP BY 1
),
s AS (
  SELECT lw.*,
         CAST(coalesce(a.metric_a, 0) AS BIGINT) AS metric_a,
         CAST(coalesce(b.metric_b, 0) AS BIGINT) AS metric_b,
         CAST(coalesce((SELECT sum(p.amount) FROM tx p
                        WHERE p.posted AND p.receiver_account_id = lw.receiver_account_id
                          AND p.t >= lw.t - INTERVAL 30 DAY AND p.t < lw.t), 0) AS DECIMAL(25,2)) AS metric_c
  FROM lw
  LEFT JOIN a ON a.account_id = lw.sender_account_id
  LEFT JOIN b ON b.account_id = lw.sender_account_id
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
)
SELECT CAST(transaction_time AS DATE) AS day, risk_level, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(amount) AS DECIMAL(25,2)) AS amount
FROM screen GROUP BY 1, 2
