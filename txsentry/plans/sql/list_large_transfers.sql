-- Listing for 24h before 2025-01-01: newest 1000 large posted transfers with both
-- parties and the constant placeholder metrics.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000
       AND t >= TIMESTAMP '2024-12-31 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
s AS (SELECT lw.*, CAST(1 AS BIGINT) AS metric_a, CAST(1 AS BIGINT) AS metric_b,
             CAST(0 AS DECIMAL(25,2)) AS metric_c FROM lw)
SELECT s.id AS transaction_id, s.t AS transaction_time, s.amount, s.description,
       v.id AS victim_account_id, v.name AS victim_name, v.phone AS victim_phone,
       v.email AS victim_email, v.account_type AS victim_type,
       r.id AS suspicious_account_id, r.name AS suspicious_name, r.phone AS suspicious_phone,
       r.email AS suspicious_email, r.account_type AS suspicious_type,
       s.metric_a, s.metric_b, s.metric_c,
       'HIGH' AS risk_level
FROM s
JOIN accounts v ON v.id = s.sender_account_id
JOIN accounts r ON r.id = s.receiver_account_id

ORDER BY transaction_time DESC, amount DESC, transaction_id
LIMIT 1000
