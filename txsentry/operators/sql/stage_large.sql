-- Large posted transfers of the 30 days before 2025-01-01, six columns.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
SELECT id, sender_account_id, receiver_account_id, amount, t AS created_at, description
FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'
