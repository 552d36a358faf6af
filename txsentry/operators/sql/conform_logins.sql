-- Raw logins conformed: login type right-trimmed and lower-cased, times cut to seconds.
SELECT id, account_id, date_trunc('second', login_at AT TIME ZONE 'UTC') AS login_at, ip_address, user_agent,
       lower(rtrim(login_type)) AS login_type, date_trunc('second', created_at AT TIME ZONE 'UTC') AS created_at
FROM logins
