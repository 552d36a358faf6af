-- Large transfers of the default period with both parties' details (inner joins).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT lw.id AS transaction_id, lw.t AS transaction_time, lw.amount, lw.description,
       v.id AS victim_account_id, v.name AS victim_name, v.phone AS victim_phone,
       v.email AS victim_email, v.account_type AS victim_type,
       r.id AS suspicious_account_id, r.name AS suspicious_name, r.phone AS suspicious_phone,
       r.email AS suspicious_email, r.account_type AS suspicious_type
FROM lw JOIN accounts v ON v.id = lw.sender_account_id JOIN accounts r ON r.id = lw.receiver_account_id
