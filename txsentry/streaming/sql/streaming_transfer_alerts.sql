-- Per large posted transfer with a time, all history: pass-through (a large posted inflow
-- of the sender 0..120 s before, itself included), post-login (a login 0..300 s before)
-- and the receiver's posted inflow in [t - 30 days, t).
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
lg AS (SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t FROM logins),
l AS (SELECT * FROM tx WHERE posted AND amount >= 50000 AND t IS NOT NULL)
SELECT o.id AS transaction_id, o.sender_account_id, o.receiver_account_id, o.t AS transaction_time,
       EXISTS (SELECT 1 FROM l i WHERE i.receiver_account_id = o.sender_account_id
               AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND) AS pass_through,
       EXISTS (SELECT 1 FROM lg g WHERE g.account_id = o.sender_account_id
               AND o.t >= g.t AND o.t <= g.t + INTERVAL 300 SECOND) AS post_login,
       CAST(coalesce((SELECT sum(p.amount) FROM tx p WHERE p.posted AND p.receiver_account_id = o.receiver_account_id
                      AND p.t >= o.t - INTERVAL 30 DAY AND p.t < o.t), 0) AS DECIMAL(25,2)) AS prior_inflow_30d
FROM l o
