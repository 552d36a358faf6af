CREATE OR REPLACE TEMPORARY FUNCTION risk_transactions(
  as_of TIMESTAMP, hours INT, min_a INT, min_b INT, max_c INT)
RETURNS TABLE (
  transaction_id BIGINT, transaction_time TIMESTAMP, amount DECIMAL(15,2), description STRING,
  victim_account_id BIGINT, victim_name STRING, victim_phone STRING, victim_email STRING, victim_type STRING,
  suspicious_account_id BIGINT, suspicious_name STRING, suspicious_phone STRING, suspicious_email STRING,
  suspicious_type STRING, metric_a BIGINT, metric_b BIGINT, metric_c DECIMAL(25,2), risk_level STRING)
RETURN
WITH large AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         date_trunc('SECOND', created_at) AS ts
  FROM transfers
  WHERE created_at >= as_of - make_dt_interval(0, hours) AND created_at < as_of
    AND coalesce(lower(rtrim(status)) = 'posted', false) AND amount >= 50000
),
inflow AS (
  SELECT DISTINCT id, receiver_account_id, amount
  FROM transfers
  WHERE created_at >= as_of - make_dt_interval(0, hours) AND created_at < as_of
    AND coalesce(lower(rtrim(status)) = 'posted', false)
),
events AS (
  SELECT receiver_account_id AS account_id, unix_seconds(ts) AS s, 0 AS kind, CAST(NULL AS BIGINT) AS id FROM large
  UNION ALL
  SELECT account_id, unix_seconds(date_trunc('SECOND', login_at)), 1, CAST(NULL AS BIGINT)
  FROM logins WHERE login_at >= as_of - make_dt_interval(0, hours) AND login_at < as_of
  UNION ALL
  SELECT sender_account_id, unix_seconds(ts), 2, id FROM large
),
sliced AS (
  SELECT e.account_id, e.s, e.kind, e.id,
         explode(CASE WHEN e.kind = 0 AND pmod(e.s, 86400) >= 86400 - 120 THEN array(e.s div 86400, e.s div 86400 + 1)
                      WHEN e.kind = 1 AND pmod(e.s, 86400) >= 86400 - 300 THEN array(e.s div 86400, e.s div 86400 + 1)
                      ELSE array(e.s div 86400) END) AS slice
  FROM events e
),
flags AS (
  SELECT account_id, kind, id,
         s - max(CASE WHEN kind = 0 THEN s END) OVER w <= 120 AS a_hit,
         s - max(CASE WHEN kind = 1 THEN s END) OVER w <= 300 AS b_hit
  FROM sliced
  WINDOW w AS (PARTITION BY account_id, slice ORDER BY s, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
per_sender AS (
  SELECT account_id, count_if(a_hit) AS metric_a, count_if(b_hit) AS metric_b
  FROM flags WHERE kind = 2 GROUP BY account_id
),
per_receiver AS (SELECT receiver_account_id, sum(amount) AS metric_c FROM inflow GROUP BY receiver_account_id),
scored AS (
  SELECT l.*, coalesce(m.metric_a, 0) AS metric_a, coalesce(m.metric_b, 0) AS metric_b,
         CAST(coalesce(c.metric_c, 0) AS DECIMAL(25,2)) AS metric_c
  FROM large l
  LEFT JOIN per_sender m ON m.account_id = l.sender_account_id
  LEFT JOIN per_receiver c ON c.receiver_account_id = l.receiver_account_id
)
SELECT s.id, s.ts, s.amount, s.description,
       v.id, v.name, v.phone, v.email, v.account_type,
       r.id, r.name, r.phone, r.email, r.account_type,
       s.metric_a, s.metric_b, s.metric_c,
       CASE WHEN s.metric_a > 0 AND s.metric_b > 0 AND s.metric_c = 0 THEN 'HIGH'
            WHEN s.metric_a > 0 OR s.metric_b > 0 THEN 'MEDIUM'
            ELSE 'LOW' END
FROM scored s
JOIN accounts v ON v.id = s.sender_account_id
JOIN accounts r ON r.id = s.receiver_account_id
WHERE s.metric_a >= min_a AND s.metric_b >= min_b AND s.metric_c <= max_c
ORDER BY s.ts DESC, s.amount DESC, s.id
