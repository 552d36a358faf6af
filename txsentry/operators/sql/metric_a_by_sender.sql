-- Metric A per sender (default period), senders with A > 0.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT o.sender_account_id, CAST(count(DISTINCT o.id) AS BIGINT) AS metric_a
FROM lw o
WHERE EXISTS (SELECT 1 FROM lw i WHERE i.receiver_account_id = o.sender_account_id
              AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND)
GROUP BY 1
