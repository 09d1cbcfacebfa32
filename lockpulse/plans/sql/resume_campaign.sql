-- Recipients of each running campaign as of its own creation time and threshold, less those with an outcome.
WITH parsed AS (
  SELECT lock_id,
         CASE WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') || 'T00:00:00Z' AS TIMESTAMPTZ)
              WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)
         END AS battery_check_timestamp
  FROM locks), run AS (
  SELECT campaign_id, created_at - threshold_days * INTERVAL 1 DAY AS cutoff
  FROM notification_campaigns WHERE status = 'running' AND created_at IS NOT NULL AND threshold_days IS NOT NULL
)
SELECT r.campaign_id, m.mapping_id, m.lock_id, m.user_id, m.fcm_id
FROM run r
JOIN parsed p ON p.battery_check_timestamp < r.cutoff
JOIN lock_user_mapping m ON m.lock_id = p.lock_id AND m.fcm_id IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM send_outcomes o WHERE o.campaign_id = r.campaign_id AND o.user_id = m.user_id AND o.lock_id = m.lock_id)
