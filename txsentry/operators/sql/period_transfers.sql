-- Transfers of the default period (30d before 2025-01-01), any size or status.
SELECT DISTINCT id, sender_account_id, receiver_account_id, amount, transaction_type, status,
       created_at AT TIME ZONE 'UTC' AS created_at, description, reference_id
FROM transfers
WHERE date_trunc('second', created_at AT TIME ZONE 'UTC') >= TIMESTAMP '2024-12-02 00:00:00'
  AND date_trunc('second', created_at AT TIME ZONE 'UTC') < TIMESTAMP '2025-01-01 00:00:00'
