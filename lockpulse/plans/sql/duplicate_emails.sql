SELECT email, CAST(count(*) AS BIGINT) AS rows
FROM users
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
