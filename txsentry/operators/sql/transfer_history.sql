-- States of every transfer with the time from which and until which each was known.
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
)
SELECT id AS transaction_id, feed_seq, sender_account_id, receiver_account_id, amount, status, created_at, valid_from,
       (SELECT min(n.valid_from) FROM states n
        WHERE n.id = o.id AND (o.valid_from IS NULL AND o.feed_seq IS NULL AND n.feed_seq IS NOT NULL OR n.valid_from > o.valid_from)) AS valid_to
FROM states o
