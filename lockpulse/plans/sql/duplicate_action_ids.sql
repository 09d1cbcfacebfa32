SELECT id, CAST(count(*) AS BIGINT) AS rows
FROM battery_check_actions
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
