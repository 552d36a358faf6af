-- Rows breaking the relational schema: repeated keys, NULLs, overlong text, unknown accounts.
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, 'duplicate_key' AS rule, id FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'logins', 'duplicate_key', id FROM logins WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'transfers', 'duplicate_key', id FROM transfers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'accounts', 'null_required', id FROM accounts WHERE id IS NULL OR name IS NULL
  UNION ALL SELECT 'logins', 'null_required', id FROM logins WHERE id IS NULL OR account_id IS NULL OR login_at IS NULL
  UNION ALL SELECT 'transfers', 'null_required', id FROM transfers
            WHERE id IS NULL OR sender_account_id IS NULL OR receiver_account_id IS NULL OR amount IS NULL
  UNION ALL SELECT 'accounts', 'too_long', id FROM accounts
            WHERE length(name) > 255 OR length(account_type) > 50 OR length(phone) > 20
               OR length(email) > 255 OR length(status) > 20
  UNION ALL SELECT 'logins', 'too_long', id FROM logins WHERE length(ip_address) > 45 OR length(login_type) > 20
  UNION ALL SELECT 'transfers', 'too_long', id FROM transfers
            WHERE length(transaction_type) > 50 OR length(status) > 20 OR length(reference_id) > 100
  UNION ALL SELECT 'logins', 'orphan', l.id FROM logins l
            WHERE l.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = l.account_id)
  UNION ALL SELECT 'transfers', 'orphan', t.id FROM transfers t
            WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.sender_account_id)
              AND t.sender_account_id IS NOT NULL
  UNION ALL SELECT 'transfers', 'orphan', t.id FROM transfers t
            WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.receiver_account_id)
              AND t.receiver_account_id IS NOT NULL
)
