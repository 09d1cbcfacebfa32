SELECT lock_id, user_id, CAST(count(*) AS BIGINT) AS rows
FROM lock_user_mapping
WHERE lock_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY lock_id, user_id
HAVING count(*) > 1
