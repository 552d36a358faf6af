-- Confirmed frauds that the screen of the past year doesn't flag, and why.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
, lg AS (SELECT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
         WHERE login_at AT TIME ZONE 'UTC' >= TIMESTAMP '2024-01-02 00:00:00' AND login_at AT TIME ZONE 'UTC' < TIMESTAMP '2025-01-01 00:00:00'),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-01-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
signal AS (
  SELECT o.sender_account_id AS account_id FROM lw o JOIN lw i ON i.receiver_account_id = o.sender_account_id
     AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND
  UNION
  SELECT o.sender_account_id FROM lw o JOIN lg l ON l.account_id = o.sender_account_id AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND
),
reports AS (SELECT transaction_id, count(*) AS reports, min(reported_at) AT TIME ZONE 'UTC' AS first_reported_at FROM disputes WHERE is_fraud GROUP BY 1),
r AS (
  SELECT p.transaction_id,
         CASE WHEN x.id IS NULL THEN 'unknown_transfer'
              WHEN x.t IS NULL OR x.t < TIMESTAMP '2024-01-02 00:00:00' OR x.t >= TIMESTAMP '2025-01-01 00:00:00' THEN 'outside_period'
              WHEN NOT x.posted THEN 'not_posted' WHEN x.amount < 50000 THEN 'below_threshold'
              WHEN x.sender_account_id NOT IN (SELECT id FROM accounts) OR x.receiver_account_id NOT IN (SELECT id FROM accounts) THEN 'unknown_party'
              WHEN x.sender_account_id NOT IN (SELECT account_id FROM signal) THEN 'no_signal' END AS reason,
         x.amount, p.reports, p.first_reported_at
  FROM reports p LEFT JOIN tx x ON x.id = p.transaction_id
)
SELECT * FROM r WHERE reason IS NOT NULL
