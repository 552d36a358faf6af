-- Pairs of a login and a large transfer by the same account within 300 s (default period).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
), lg AS (
  SELECT DISTINCT id, account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'),
lgw AS (SELECT * FROM lg WHERE t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT l.id AS login_id, o.id AS transaction_id, o.sender_account_id AS account_id,
       l.t AS login_at, o.t AS transfer_time, CAST(epoch(o.t) - epoch(l.t) AS BIGINT) AS gap_seconds
FROM lgw l JOIN lw o ON l.account_id = o.sender_account_id
 AND o.t >= l.t AND o.t <= l.t + INTERVAL 300 SECOND
