-- Accounts that share a phone number or e-mail address, directly or through others.
WITH RECURSIVE c AS (
  SELECT id, regexp_replace(regexp_replace(phone, '^\s*\+86', ''), '[^0-9]', '', 'g') AS phone, lower(trim(email)) AS email FROM accounts
),
links AS (
  SELECT a.id AS x, b.id AS y FROM c a JOIN c b ON a.phone = b.phone AND a.phone <> ''
  UNION SELECT a.id, b.id FROM c a JOIN c b ON a.email = b.email AND a.email <> ''
),
reached AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reached r JOIN links l ON l.x = r.y)
SELECT x AS account_id, min(y) AS group_id, count(*) AS group_size FROM reached GROUP BY x HAVING count(*) > 1
