-- The 100 newest transfers whose two parties exist, with names.
WITH tx AS (SELECT DISTINCT id, created_at AT TIME ZONE 'UTC' AS created_at, amount, description, status,
                   sender_account_id, receiver_account_id FROM transfers)
SELECT tx.id, tx.created_at, tx.amount, tx.description, tx.status, s.name AS sender_name, r.name AS receiver_name
FROM tx JOIN accounts s ON s.id = tx.sender_account_id JOIN accounts r ON r.id = tx.receiver_account_id
ORDER BY tx.created_at DESC NULLS LAST, tx.id
LIMIT 100
