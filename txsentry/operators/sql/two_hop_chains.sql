-- Triples of distinct large posted transfers of the default period, each a forward
-- (sent by the previous receiver 0..120 s later) of the one before.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lw AS (
  SELECT * FROM tx WHERE posted AND amount >= 50000
   AND t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00'
),
fw AS (
  SELECT x.id AS x_id, y.id AS y_id FROM lw x JOIN lw y
    ON y.sender_account_id = x.receiver_account_id AND y.id <> x.id
   AND y.t >= x.t AND y.t <= x.t + INTERVAL 120 SECOND
)
SELECT a.x_id AS first_id, a.y_id AS second_id, b.y_id AS third_id,
       t1.sender_account_id AS victim_account_id, t2.sender_account_id AS mule1_account_id,
       t3.sender_account_id AS mule2_account_id, t3.receiver_account_id AS beneficiary_account_id,
       CAST(epoch(t3.t) - epoch(t1.t) AS BIGINT) AS total_seconds
FROM fw a JOIN fw b ON b.x_id = a.y_id
JOIN lw t1 ON t1.id = a.x_id JOIN lw t2 ON t2.id = a.y_id JOIN lw t3 ON t3.id = b.y_id
WHERE a.x_id <> b.y_id
