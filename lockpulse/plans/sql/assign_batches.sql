WITH parsed AS (
  SELECT lock_id,
         CASE WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') || 'T00:00:00Z' AS TIMESTAMPTZ)
              WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)
         END AS battery_check_timestamp
  FROM locks
), stale AS (
  SELECT * FROM parsed WHERE battery_check_timestamp < TIMESTAMPTZ '2026-01-31 12:00:00+00'
), rec AS (
  SELECT m.mapping_id, m.lock_id, m.user_id FROM lock_user_mapping m
  WHERE m.fcm_id IS NOT NULL AND m.lock_id IN (SELECT lock_id FROM stale)
)
SELECT mapping_id, user_id, lock_id, CAST(((user_id % 16) + 16) % 16 AS INTEGER) AS shard,
       CAST(row_number() OVER (PARTITION BY ((user_id % 16) + 16) % 16 ORDER BY user_id, lock_id, mapping_id) AS BIGINT) AS position,
       CAST((row_number() OVER (PARTITION BY ((user_id % 16) + 16) % 16 ORDER BY user_id, lock_id, mapping_id) - 1) // 100 AS BIGINT) AS batch_no
FROM rec
