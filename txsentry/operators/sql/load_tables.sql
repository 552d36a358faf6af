-- Rows read and distinct conformed rows written per table.
SELECT 'accounts' AS table_name, CAST((SELECT count(*) FROM accounts) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT id, name, lower(rtrim(account_type)), phone, email,
              date_trunc('second', created_at), lower(rtrim(status)) FROM accounts)) AS BIGINT) AS rows_written
UNION ALL
SELECT 'logins', (SELECT count(*) FROM logins),
       (SELECT count(*) FROM (SELECT DISTINCT id, account_id, date_trunc('second', login_at), ip_address, user_agent,
              lower(rtrim(login_type)), date_trunc('second', created_at) FROM logins))
UNION ALL
SELECT 'transfers', (SELECT count(*) FROM transfers),
       (SELECT count(*) FROM (SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, transaction_type,
              lower(rtrim(status)), date_trunc('second', created_at), description, reference_id FROM transfers))
