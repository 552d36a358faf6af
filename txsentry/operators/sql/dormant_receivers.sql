-- Receivers whose latest inflow in the default period came >= 31 days after the previous one.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, description,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
),
inflow AS (SELECT receiver_account_id, t FROM tx WHERE posted AND t IS NOT NULL),
latest AS (
  SELECT receiver_account_id, max(t) AS latest_inflow_time FROM inflow WHERE t >= TIMESTAMP '2024-12-02 00:00:00' AND t < TIMESTAMP '2025-01-01 00:00:00' GROUP BY 1
),
prev AS (
  SELECT l.receiver_account_id, l.latest_inflow_time,
         (SELECT max(i.t) FROM inflow i WHERE i.receiver_account_id = l.receiver_account_id
           AND i.t < l.latest_inflow_time) AS previous_inflow_time
  FROM latest l
)
SELECT receiver_account_id, latest_inflow_time, previous_inflow_time,
       CAST(floor((epoch(latest_inflow_time) - epoch(previous_inflow_time)) / 86400) AS BIGINT) AS gap_days
FROM prev
WHERE previous_inflow_time IS NOT NULL
  AND epoch(latest_inflow_time) - epoch(previous_inflow_time) >= 2678400
