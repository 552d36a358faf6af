-- Inbound and outbound legs of the large transfers of the default period.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT id AS transaction_id, receiver_account_id AS account_id, 'in' AS leg, t AS event_time, amount FROM lw
UNION ALL
SELECT id, sender_account_id, 'out', t, amount FROM lw
