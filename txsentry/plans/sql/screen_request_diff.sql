-- Each stored request screened twice, on what was known at its time and on 2025-01-01: rows in only one result.
WITH d AS (SELECT DISTINCT ON (feed_seq) * FROM transfer_feed),
v AS (
  SELECT feed_seq, id, sender_account_id, receiver_account_id,
         TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(15,2)) AS amount, status,
         try_strptime(substr(replace(created_at, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S') AS created_at,
         received_at AT TIME ZONE 'UTC' AS valid_from
  FROM d
  WHERE sender_account_id IS NOT NULL AND receiver_account_id IS NOT NULL
    AND regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$')
    AND TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(15,2)) IS NOT NULL
    AND regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?$')
    AND try_strptime(substr(replace(created_at, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
s AS (
  SELECT DISTINCT CAST(NULL AS BIGINT) AS feed_seq, x.id, sender_account_id, receiver_account_id, amount, status,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS created_at,
         (SELECT min(recorded_at) FROM transfer_arrivals a WHERE a.transaction_id = x.id) AT TIME ZONE 'UTC' AS valid_from
  FROM transfers x
),
states AS (
  SELECT * FROM s WHERE valid_from IS NULL
     OR NOT EXISTS (SELECT 1 FROM v WHERE v.id = s.id AND v.valid_from <= s.valid_from)
  UNION ALL
  SELECT * FROM v WHERE id IS NULL
     OR NOT EXISTS (SELECT 1 FROM v w WHERE w.id = v.id AND w.valid_from = v.valid_from AND w.feed_seq > v.feed_seq)
),
history AS (
  SELECT id AS transaction_id, feed_seq, sender_account_id, receiver_account_id, amount, status, created_at, valid_from,
         (SELECT min(n.valid_from) FROM states n
          WHERE n.id = o.id AND (o.valid_from IS NULL AND o.feed_seq IS NULL AND n.feed_seq IS NOT NULL OR n.valid_from > o.valid_from)) AS valid_to
  FROM states o
),
k AS (
  SELECT request_id, moment, late, date_trunc('second', asked) AS we, coalesce(min_metric_a, 1) AS min_a,
         coalesce(min_metric_b, 1) AS min_b, coalesce(max_metric_c, 0) AS max_c,
         date_trunc('second', asked) - INTERVAL 1 HOUR * CASE lower(rtrim(time_range)) WHEN '24h' THEN 24 WHEN '3d' THEN 72
           WHEN '7d' THEN 168 WHEN '30d' THEN 720 WHEN '6m' THEN 4320 WHEN '1y' THEN 8760 ELSE 24 END AS ws
  FROM (SELECT *, requested_at AT TIME ZONE 'UTC' AS asked FROM screen_requests),
       LATERAL (SELECT unnest([asked, TIMESTAMP '2025-01-01']) AS moment, unnest([false, true]) AS late)
  WHERE asked < TIMESTAMP '2025-01-01'
),
p AS (
  SELECT k.*, h.transaction_id, h.feed_seq, h.sender_account_id AS sender, h.receiver_account_id AS receiver, h.amount, h.created_at AS t
  FROM k JOIN history h ON h.created_at >= ws AND h.created_at < we AND lower(rtrim(h.status)) = 'posted'
   AND (h.valid_from IS NULL OR h.valid_from <= moment) AND (h.valid_to IS NULL OR h.valid_to > moment)
),
c AS (SELECT request_id, late, receiver, sum(amount) AS c FROM p GROUP BY ALL),
l AS (SELECT * FROM p WHERE amount >= 50000),
a AS (
  SELECT o.request_id, o.late, o.sender, count(DISTINCT (o.transaction_id, o.feed_seq)) AS a
  FROM l o JOIN l i ON i.request_id = o.request_id AND i.late = o.late AND i.receiver = o.sender
   AND o.t >= i.t AND o.t <= i.t + INTERVAL 120 SECOND
  GROUP BY ALL
),
g AS (SELECT DISTINCT account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS t, created_at AT TIME ZONE 'UTC' AS seen FROM logins),
b AS (
  SELECT o.request_id, o.late, o.sender, count(DISTINCT (o.transaction_id, o.feed_seq)) AS b
  FROM l o JOIN g ON g.account_id = o.sender AND g.t >= o.ws AND o.t >= g.t AND o.t <= g.t + INTERVAL 300 SECOND
   AND (g.seen IS NULL OR g.seen <= o.moment)
  GROUP BY ALL
),
r AS (
  SELECT l.request_id, l.late, l.transaction_id, CASE WHEN l.transaction_id IS NULL THEN l.feed_seq END AS feed_seq, l.t, l.amount,
         CASE WHEN a > 0 AND b > 0 AND c = 0 THEN 'HIGH' WHEN a > 0 OR b > 0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM l LEFT JOIN a USING (request_id, late, sender) LEFT JOIN b USING (request_id, late, sender) JOIN c USING (request_id, late, receiver)
  WHERE coalesce(a, 0) >= min_a AND coalesce(b, 0) >= min_b AND c <= max_c
    AND l.sender IN (SELECT id FROM accounts) AND l.receiver IN (SELECT id FROM accounts)
)
SELECT request_id, transaction_id, feed_seq, CASE WHEN late THEN 'gained' ELSE 'lost' END AS change,
       t AS transaction_time, amount, risk_level
FROM r
WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.request_id = r.request_id AND o.late <> r.late
                  AND o.transaction_id IS NOT DISTINCT FROM r.transaction_id AND o.feed_seq IS NOT DISTINCT FROM r.feed_seq)
