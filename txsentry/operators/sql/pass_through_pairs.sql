-- Pairs of a large inflow and a large outflow of one account within 120 s (default period).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00')
SELECT i.id AS inbound_id, o.id AS outbound_id, o.sender_account_id AS account_id,
       i.t AS inbound_time, o.t AS outbound_time,
       CAST(epoch(o.t) - epoch(i.t) AS BIGINT) AS gap_seconds
FROM lw i JOIN lw o ON i.receiver_account_id = o.sender_account_id
 AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND
