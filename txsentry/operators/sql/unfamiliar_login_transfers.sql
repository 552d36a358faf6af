-- Large transfers after a login from an address or device that no earlier login of the account had.
WITH lg AS (
  SELECT DISTINCT id, account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t,
         lower(trim(ip_address)) AS address, user_agent AS device FROM logins
),
tx AS (
  SELECT DISTINCT id, sender_account_id, date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers WHERE lower(rtrim(status)) = 'posted' AND amount >= 50000
),
pairs AS (
  SELECT x.id AS transaction_id, l.*, CAST(epoch(x.t) - epoch(l.t) AS BIGINT) AS gap_seconds
  FROM tx x JOIN lg l ON l.account_id = x.sender_account_id AND x.t >= l.t AND x.t <= l.t + INTERVAL 300 SECOND
  WHERE x.t >= TIMESTAMP '2024-12-02 00:00:00' AND x.t < TIMESTAMP '2025-01-01 00:00:00' AND l.t >= TIMESTAMP '2024-12-02 00:00:00'
),
judged AS (SELECT DISTINCT ON (transaction_id) * FROM pairs ORDER BY transaction_id, t DESC, id DESC),
r AS (
  SELECT transaction_id, account_id, id AS login_id, gap_seconds,
         coalesce(address <> '' AND NOT EXISTS (SELECT 1 FROM lg e WHERE e.account_id = j.account_id AND e.t < j.t AND e.address = j.address), false) AS new_address,
         coalesce(trim(device) <> '' AND NOT EXISTS (SELECT 1 FROM lg e WHERE e.account_id = j.account_id AND e.t < j.t AND e.device = j.device), false) AS new_device
  FROM judged j WHERE EXISTS (SELECT 1 FROM lg e WHERE e.account_id = j.account_id AND e.t < j.t)
)
SELECT * FROM r WHERE new_address OR new_device
