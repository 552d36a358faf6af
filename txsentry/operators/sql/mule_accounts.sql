-- Accounts that passed on at least two large inflows of the default period with a large
-- outflow of their own 0..120 s later, most forwarded first.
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
  SELECT x.id AS x_id, x.receiver_account_id AS account_id, y.id AS y_id, y.amount AS y_amount
  FROM lw x JOIN lw y ON y.sender_account_id = x.receiver_account_id AND y.id <> x.id
   AND y.t >= x.t AND y.t <= x.t + INTERVAL 120 SECOND
),
got AS (SELECT receiver_account_id AS account_id, count(*) AS large_inflows, sum(amount) AS inflow_amount
        FROM lw GROUP BY 1),
fin AS (SELECT account_id, count(DISTINCT x_id) AS forwarded_inflows FROM fw GROUP BY 1),
onw AS (SELECT account_id, sum(y_amount) AS onward_amount FROM (SELECT DISTINCT account_id, y_id, y_amount FROM fw) GROUP BY 1)
SELECT g.account_id, CAST(g.large_inflows AS BIGINT) AS large_inflows, CAST(f.forwarded_inflows AS BIGINT) AS forwarded_inflows,
       CAST(f.forwarded_inflows AS DOUBLE) / g.large_inflows AS forwarded_share,
       CAST(g.inflow_amount AS DECIMAL(25,2)) AS inflow_amount,
       CAST(coalesce(o.onward_amount, 0) AS DECIMAL(25,2)) AS onward_amount
FROM got g JOIN fin f ON f.account_id = g.account_id LEFT JOIN onw o ON o.account_id = g.account_id
WHERE f.forwarded_inflows >= 2
ORDER BY forwarded_inflows DESC, account_id
