-- Large transfers to receivers that the sender never paid at an earlier second.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
SELECT id AS transaction_id, sender_account_id, receiver_account_id, t AS transaction_time, amount,
       (SELECT count(*) FROM tx e WHERE e.posted AND e.sender_account_id = x.sender_account_id AND e.t < x.t) AS earlier_payments,
       (SELECT max(amount) FROM tx e WHERE e.posted AND e.sender_account_id = x.sender_account_id AND e.t < x.t) AS earlier_max
FROM tx x
WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM tx e WHERE e.posted AND e.sender_account_id = x.sender_account_id
                  AND e.receiver_account_id = x.receiver_account_id AND e.t < x.t)
