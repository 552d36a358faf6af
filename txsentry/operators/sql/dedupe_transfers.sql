-- Transfers with repeated rows removed.
SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, transaction_type, status,
       created_at AT TIME ZONE 'UTC' AS created_at, description, reference_id
FROM transfers
