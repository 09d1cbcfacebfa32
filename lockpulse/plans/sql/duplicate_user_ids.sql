SELECT user_id, CAST(count(*) AS BIGINT) AS rows
FROM users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
