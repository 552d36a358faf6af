-- The strict screen for 6m before 2025-01-01 as tab-separated lines: header first, then rows
-- in order; nulls empty, times as text, a value holding a tab or line break quoted.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-07-05 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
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
SELECT s.id AS tx_id, s.t AS tx_time, s.amount, s.sender_account_id AS victim_account_id, v.name AS victim_name,
       s.receiver_account_id AS suspicious_account_id, r.name AS suspicious_name,
       s.metric_a, s.metric_b, s.metric_c
FROM s LEFT JOIN accounts v ON v.id = s.sender_account_id LEFT JOIN accounts r ON r.id = s.receiver_account_id
WHERE s.metric_a > 0 AND s.metric_b > 0 AND s.metric_c = 0
)
SELECT CAST(1 AS BIGINT) AS line_no, 'tx_id	tx_time	amount	victim_account_id	victim_name	suspicious_account_id	suspicious_name	metric_a	metric_b	metric_c' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY tx_time DESC, tx_id) AS BIGINT), coalesce(CASE WHEN regexp_matches(CAST(tx_id AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(tx_id AS VARCHAR), '"', '""') || '"' ELSE CAST(tx_id AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(strftime(tx_time, '%Y-%m-%d %H:%M:%S'), '[\t\n\r]') THEN '"' || replace(strftime(tx_time, '%Y-%m-%d %H:%M:%S'), '"', '""') || '"' ELSE strftime(tx_time, '%Y-%m-%d %H:%M:%S') END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(amount AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(amount AS VARCHAR), '"', '""') || '"' ELSE CAST(amount AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(victim_account_id AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(victim_account_id AS VARCHAR), '"', '""') || '"' ELSE CAST(victim_account_id AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(victim_name AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(victim_name AS VARCHAR), '"', '""') || '"' ELSE CAST(victim_name AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(suspicious_account_id AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(suspicious_account_id AS VARCHAR), '"', '""') || '"' ELSE CAST(suspicious_account_id AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(suspicious_name AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(suspicious_name AS VARCHAR), '"', '""') || '"' ELSE CAST(suspicious_name AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(metric_a AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(metric_a AS VARCHAR), '"', '""') || '"' ELSE CAST(metric_a AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(metric_b AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(metric_b AS VARCHAR), '"', '""') || '"' ELSE CAST(metric_b AS VARCHAR) END, '') || chr(9) || coalesce(CASE WHEN regexp_matches(CAST(metric_c AS VARCHAR), '[\t\n\r]') THEN '"' || replace(CAST(metric_c AS VARCHAR), '"', '""') || '"' ELSE CAST(metric_c AS VARCHAR) END, '')
FROM screen
