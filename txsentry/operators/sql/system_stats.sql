-- Dashboard counts of distinct ids; large means amount >= 50000 and posted, any time.
SELECT (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM accounts) AS total_accounts,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM logins) AS total_logins,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM transfers) AS total_transactions,
       (SELECT CAST(count(DISTINCT id) AS BIGINT) FROM transfers
         WHERE amount >= 50000 AND lower(rtrim(status)) = 'posted') AS large_transactions
