-- Raw transfers conformed: status right-trimmed and lower-cased, times cut to seconds.
SELECT id, sender_account_id, receiver_account_id, amount, transaction_type, lower(rtrim(status)) AS status,
       date_trunc('second', created_at AT TIME ZONE 'UTC') AS created_at, description, reference_id
FROM transfers
