-- One-row summary of the per-account indicators (default period).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT id, account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
lgw AS (SELECT * FROM lg WHERE t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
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
c AS (SELECT receiver_account_id AS account_id, sum(amount) AS metric_c FROM tx WHERE posted AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1),
ind AS (
  SELECT acc.id AS account_id,
         CAST(coalesce(a.metric_a, 0) AS BIGINT) AS metric_a,
         CAST(coalesce(b.metric_b, 0) AS BIGINT) AS metric_b,
         CAST(coalesce(c.metric_c, 0) AS DECIMAL(25,2)) AS metric_c
  FROM accounts acc
  LEFT JOIN a ON a.account_id = acc.id LEFT JOIN b ON b.account_id = acc.id LEFT JOIN c ON c.account_id = acc.id
)
SELECT CAST(count(*) AS BIGINT) AS total_accounts,
       CAST(sum(CASE WHEN metric_a > 0 THEN 1 ELSE 0 END) AS BIGINT) AS accounts_with_metric_a,
       CAST(sum(CASE WHEN metric_b > 0 THEN 1 ELSE 0 END) AS BIGINT) AS accounts_with_metric_b,
       CAST(sum(CASE WHEN metric_c = 0 THEN 1 ELSE 0 END) AS BIGINT) AS accounts_with_metric_c_zero,
       avg(CAST(metric_a AS DOUBLE)) AS avg_metric_a,
       avg(CAST(metric_b AS DOUBLE)) AS avg_metric_b,
       avg(CAST(metric_c AS DOUBLE)) AS avg_metric_c
FROM ind
