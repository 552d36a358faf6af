-- Large transfers of the default period with party names (left joins).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT lw.id AS tx_id, lw.t AS tx_time, lw.amount,
       lw.sender_account_id AS victim_account_id, v.name AS victim_name,
       lw.receiver_account_id AS suspicious_account_id, r.name AS suspicious_name
FROM lw LEFT JOIN accounts v ON v.id = lw.sender_account_id LEFT JOIN accounts r ON r.id = lw.receiver_account_id
