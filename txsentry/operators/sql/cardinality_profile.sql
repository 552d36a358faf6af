-- Distinct-value count of each indexed key set (NULL counted as a value) and its class.
WITH c AS (
  SELECT 'accounts' AS table_name, 'idx_account_type' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT account_type FROM accounts)
  UNION ALL SELECT 'accounts' AS table_name, 'idx_status' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT status FROM accounts)
  UNION ALL SELECT 'accounts' AS table_name, 'idx_created_at' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT created_at FROM accounts)
  UNION ALL SELECT 'logins' AS table_name, 'idx_account_login' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT account_id, login_at FROM logins)
  UNION ALL SELECT 'logins' AS table_name, 'idx_login_time' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT login_at FROM logins)
  UNION ALL SELECT 'logins' AS table_name, 'idx_account_id' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT account_id FROM logins)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_sender' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT sender_account_id FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_receiver' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT receiver_account_id FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_amount' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT amount FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_created_at' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT created_at FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_status' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT status FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_sender_time' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT sender_account_id, created_at FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_receiver_time' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT receiver_account_id, created_at FROM transfers)
  UNION ALL SELECT 'transactions' AS table_name, 'idx_amount_time' AS index_name, CAST(count(*) AS BIGINT) AS cardinality FROM (SELECT DISTINCT amount, created_at FROM transfers)
)
SELECT table_name, index_name, cardinality,
       CASE WHEN cardinality > 1000000 THEN 'High' WHEN cardinality > 100000 THEN 'Medium' ELSE 'Low' END AS selectivity
FROM c ORDER BY table_name, cardinality DESC, index_name
