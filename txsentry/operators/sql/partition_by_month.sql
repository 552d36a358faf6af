-- Rows of transfers per UTC calendar month of created_at (null month for null times).
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows
FROM transfers GROUP BY 1
