-- One case file per account that received stolen money.
WITH tx AS (
  SELECT DISTINCT id, sender_account_id, receiver_account_id, amount,
         coalesce(lower(rtrim(status)) = 'posted', false) AS posted,
         date_trunc('second', created_at AT TIME ZONE 'UTC') AS t
  FROM transfers
)
, fraud AS (SELECT transaction_id, dispute_id FROM disputes WHERE is_fraud),
theft AS (SELECT * FROM tx WHERE posted AND id IN (SELECT transaction_id FROM fraud)),
moved AS (
  SELECT DISTINCT h.receiver_account_id AS account_id, o.* FROM theft h
  JOIN tx o ON o.posted AND o.sender_account_id = h.receiver_account_id AND o.id <> h.id AND o.t >= h.t AND o.t <= h.t + INTERVAL 120 SECOND
)
SELECT c.account_id, a.name, a.phone, a.email, a.status,
       (SELECT list({'transaction_id': h.id, 'transaction_time': h.t, 'amount': h.amount, 'sender_account_id': h.sender_account_id, 'sender_name': s.name}
                    ORDER BY h.t NULLS LAST, h.id)
        FROM theft h LEFT JOIN accounts s ON s.id = h.sender_account_id WHERE h.receiver_account_id = c.account_id) AS thefts,
       (SELECT list(dispute_id ORDER BY dispute_id) FROM fraud WHERE transaction_id IN (SELECT id FROM theft h WHERE h.receiver_account_id = c.account_id)) AS dispute_ids,
       coalesce((SELECT list({'transaction_id': m.id, 'transaction_time': m.t, 'amount': m.amount, 'receiver_account_id': m.receiver_account_id} ORDER BY m.t, m.id)
                 FROM moved m WHERE m.account_id = c.account_id), []) AS moved_on
FROM (SELECT DISTINCT receiver_account_id AS account_id FROM theft) c LEFT JOIN accounts a ON a.id = c.account_id
