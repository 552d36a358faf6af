-- Posted inflows reaching a receiver >= 31 days after its previous posted inflow, all history.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
inflow AS (SELECT id, receiver_account_id, t FROM tx WHERE posted AND t IS NOT NULL),
prev AS (
  SELECT i.id, i.receiver_account_id, i.t,
         (SELECT max(j.t) FROM inflow j WHERE j.receiver_account_id = i.receiver_account_id AND j.t < i.t) AS p
  FROM inflow i
)
SELECT id AS transaction_id, receiver_account_id, t AS inflow_time, p AS previous_inflow_time,
       CAST(floor((epoch(t) - epoch(p)) / 86400) AS BIGINT) AS gap_days
FROM prev
WHERE p IS NOT NULL AND epoch(t) - epoch(p) >= 2678400
