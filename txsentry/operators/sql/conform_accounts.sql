-- Raw accounts conformed: account type and status right-trimmed and lower-cased, times cut to seconds.
SELECT id, name, lower(rtrim(account_type)) AS account_type, phone, email,
       date_trunc('second', created_at AT TIME ZONE 'UTC') AS created_at, lower(rtrim(status)) AS status
FROM accounts
