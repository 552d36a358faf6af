-- Metric C per receiver: posted inflow of any size in the default period.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
SELECT receiver_account_id, CAST(sum(amount) AS DECIMAL(25,2)) AS inflow, CAST(count(*) AS BIGINT) AS transfers
FROM tx WHERE posted AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
