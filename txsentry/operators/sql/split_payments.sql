-- Transfers under 50,000 that reach it with the sender's others of the 24 hours up to them.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
, small AS (SELECT * FROM tx WHERE posted AND amount > 0 AND amount < 50000 AND t IS NOT NULL)
SELECT x.id AS transaction_id, x.sender_account_id, x.t AS transaction_time, count(*) AS window_transfers,
       CAST(sum(w.amount) AS DECIMAL(25,2)) AS window_amount
FROM small x JOIN small w ON w.sender_account_id = x.sender_account_id AND w.t > x.t - INTERVAL 24 HOUR AND w.t <= x.t
GROUP BY ALL HAVING sum(w.amount) >= 50000
