-- Rows before and after deleting closed accounts with their logins and transfers.
WITH closed AS (SELECT id FROM accounts WHERE lower(rtrim(status)) = 'closed')
SELECT 'accounts' AS table_name, CAST((SELECT count(*) FROM accounts) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM accounts WHERE id NOT IN (SELECT id FROM closed)) AS BIGINT) AS rows_after
UNION ALL
SELECT 'logins', (SELECT count(*) FROM logins),
       (SELECT count(*) FROM logins WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM closed))
UNION ALL
SELECT 'transfers', (SELECT count(*) FROM transfers),
       (SELECT count(*) FROM transfers
         WHERE sender_account_id NOT IN (SELECT id FROM closed) AND receiver_account_id NOT IN (SELECT id FROM closed))
