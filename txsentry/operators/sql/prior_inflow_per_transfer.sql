-- Receiver's posted inflow in [t - 30 days, t) for each large transfer of the default period.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT lw.id AS transaction_id, lw.receiver_account_id, lw.t AS transaction_time,
       CAST(coalesce((SELECT sum(p.amount) FROM tx p
                      WHERE p.posted AND p.receiver_account_id = lw.receiver_account_id
                        AND p.t >= lw.t - INTERVAL 30 DAY AND p.t < lw.t), 0) AS DECIMAL(25,2)) AS prior_inflow
FROM lw
