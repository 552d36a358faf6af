-- Large posted transfers of all time, null times included.
SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, transaction_type, status,
       created_at AT TIME ZONE 'UTC' AS created_at, description, reference_id
FROM transfers
WHERE amount >= 50000 AND lower(rtrim(status)) = 'posted'
