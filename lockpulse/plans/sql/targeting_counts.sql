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
)
SELECT CAST((SELECT count(*) FROM stale) AS BIGINT) AS stale_locks,
       CAST((SELECT count(*) FROM lock_user_mapping m WHERE m.fcm_id IS NOT NULL AND m.lock_id IN (SELECT lock_id FROM stale)) AS BIGINT) AS messages,
       CAST((SELECT count(DISTINCT user_id) FROM lock_user_mapping m WHERE m.fcm_id IS NOT NULL AND m.lock_id IN (SELECT lock_id FROM stale)) AS BIGINT) AS recipient_users,
       CAST((SELECT count(*) FROM lock_user_mapping m WHERE m.fcm_id IS NULL AND m.lock_id IN (SELECT lock_id FROM stale)) AS BIGINT) AS skipped_no_token,
       CAST((SELECT count(*) FROM stale s WHERE NOT EXISTS (SELECT 1 FROM lock_user_mapping m WHERE m.lock_id = s.lock_id AND m.fcm_id IS NOT NULL)) AS BIGINT) AS unreachable_locks
