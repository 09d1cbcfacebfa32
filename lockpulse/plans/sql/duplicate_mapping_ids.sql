SELECT mapping_id, CAST(count(*) AS BIGINT) AS rows
FROM lock_user_mapping
WHERE mapping_id IS NOT NULL
GROUP BY mapping_id
HAVING count(*) > 1
