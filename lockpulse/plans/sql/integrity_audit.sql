-- Violation counts per table, rule and column, composed from the per-rule queries.
SELECT table_name, rule, column_name, CAST(n AS BIGINT) AS violations FROM (
SELECT 'users' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT user_id, 'user_id' AS column_name, 'not_null' AS rule FROM users WHERE user_id IS NULL
UNION ALL SELECT user_id, 'name', 'too_long' FROM users WHERE length(name) > 255
UNION ALL SELECT user_id, 'email', 'too_long' FROM users WHERE length(email) > 255
) GROUP BY rule, column_name
UNION ALL
SELECT 'lock_user_mapping' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT mapping_id, 'lock_id' AS column_name, 'not_null' AS rule FROM lock_user_mapping WHERE lock_id IS NULL
UNION ALL SELECT mapping_id, 'user_id', 'not_null' FROM lock_user_mapping WHERE user_id IS NULL
UNION ALL SELECT mapping_id, 'fcm_id', 'too_long' FROM lock_user_mapping WHERE length(fcm_id) > 255
) GROUP BY rule, column_name
UNION ALL
SELECT 'notification_campaigns' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT campaign_id, 'campaign_type' AS column_name, 'not_null' AS rule FROM notification_campaigns WHERE campaign_type IS NULL
UNION ALL SELECT campaign_id, 'threshold_days', 'not_null' FROM notification_campaigns WHERE threshold_days IS NULL
UNION ALL SELECT campaign_id, 'campaign_id', 'bad_uuid' FROM notification_campaigns
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT campaign_id, 'campaign_type', 'too_long' FROM notification_campaigns WHERE length(campaign_type) > 50
UNION ALL SELECT campaign_id, 'status', 'too_long' FROM notification_campaigns WHERE length(status) > 20
) GROUP BY rule, column_name
UNION ALL
SELECT 'notification_logs' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT id, 'user_id' AS column_name, 'not_null' AS rule FROM notification_logs WHERE user_id IS NULL
UNION ALL SELECT id, 'lock_id', 'not_null' FROM notification_logs WHERE lock_id IS NULL
UNION ALL SELECT id, 'fcm_id', 'not_null' FROM notification_logs WHERE fcm_id IS NULL
UNION ALL SELECT id, 'campaign_id', 'bad_uuid' FROM notification_logs
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT id, 'fcm_id', 'too_long' FROM notification_logs WHERE length(fcm_id) > 255
UNION ALL SELECT id, 'status', 'too_long' FROM notification_logs WHERE length(status) > 20
) GROUP BY rule, column_name
UNION ALL
SELECT 'notification_clicks' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT id, 'user_id' AS column_name, 'not_null' AS rule FROM notification_clicks WHERE user_id IS NULL
UNION ALL SELECT id, 'campaign_id', 'bad_uuid' FROM notification_clicks
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT id, 'ip_address', 'bad_address' FROM notification_clicks
  WHERE ip_address IS NOT NULL AND NOT regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|(([0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|::|::[0-9a-fA-F]{1,4}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){5}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){6}|[0-9a-fA-F]{1,4}::|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){5}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}::|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){5}::|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){5}::[0-9a-fA-F]{1,4}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){6}::|([0-9a-fA-F]{1,4}:){6}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::[0-9a-fA-F]{1,4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){2}::[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){1}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){3}::[0-9a-fA-F]{1,4}:(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}|[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{1,4}){4}::(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])){3}))')
) GROUP BY rule, column_name
UNION ALL
SELECT 'battery_check_actions' AS table_name, rule, column_name, count(*) AS n FROM (
SELECT id, 'user_id' AS column_name, 'not_null' AS rule FROM battery_check_actions WHERE user_id IS NULL
UNION ALL SELECT id, 'lock_id', 'not_null' FROM battery_check_actions WHERE lock_id IS NULL
UNION ALL SELECT id, 'campaign_id', 'bad_uuid' FROM battery_check_actions
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
) GROUP BY rule, column_name
UNION ALL
SELECT 'users', 'duplicate_key', 'user_id', count(*) FROM (
SELECT user_id, CAST(count(*) AS BIGINT) AS rows
FROM users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 1
)
UNION ALL
SELECT 'users', 'duplicate_key', 'email', count(*) FROM (
SELECT email, CAST(count(*) AS BIGINT) AS rows
FROM users
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
)
UNION ALL
SELECT 'lock_user_mapping', 'duplicate_key', 'lock_id,user_id', count(*) FROM (
SELECT lock_id, user_id, CAST(count(*) AS BIGINT) AS rows
FROM lock_user_mapping
WHERE lock_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY lock_id, user_id
HAVING count(*) > 1
)
UNION ALL
SELECT 'lock_user_mapping', 'duplicate_key', 'mapping_id', count(*) FROM (
SELECT mapping_id, CAST(count(*) AS BIGINT) AS rows
FROM lock_user_mapping
WHERE mapping_id IS NOT NULL
GROUP BY mapping_id
HAVING count(*) > 1
)
UNION ALL
SELECT 'notification_campaigns', 'duplicate_key', 'campaign_id', count(*) FROM (
SELECT campaign_id, CAST(count(*) AS BIGINT) AS rows
FROM notification_campaigns
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
HAVING count(*) > 1
)
UNION ALL
SELECT 'notification_logs', 'duplicate_key', 'id', count(*) FROM (
SELECT id, CAST(count(*) AS BIGINT) AS rows
FROM notification_logs
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
)
UNION ALL
SELECT 'notification_clicks', 'duplicate_key', 'id', count(*) FROM (
SELECT id, CAST(count(*) AS BIGINT) AS rows
FROM notification_clicks
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
)
UNION ALL
SELECT 'battery_check_actions', 'duplicate_key', 'id', count(*) FROM (
SELECT id, CAST(count(*) AS BIGINT) AS rows
FROM battery_check_actions
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
)
UNION ALL
SELECT 'lock_user_mapping', 'orphan', 'user_id', count(*) FROM (
SELECT c.mapping_id, c.user_id
FROM lock_user_mapping c
WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
)
UNION ALL
SELECT 'notification_logs', 'orphan', 'user_id', count(*) FROM (
SELECT c.id, c.user_id
FROM notification_logs c
WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
)
UNION ALL
SELECT 'notification_logs', 'orphan', 'campaign_id', count(*) FROM (
SELECT c.id, c.campaign_id
FROM notification_logs c
WHERE c.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_campaigns p WHERE p.campaign_id = c.campaign_id)
)
UNION ALL
SELECT 'notification_clicks', 'orphan', 'user_id', count(*) FROM (
SELECT c.id, c.user_id
FROM notification_clicks c
WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
)
UNION ALL
SELECT 'notification_clicks', 'orphan', 'campaign_id', count(*) FROM (
SELECT c.id, c.campaign_id
FROM notification_clicks c
WHERE c.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_campaigns p WHERE p.campaign_id = c.campaign_id)
)
UNION ALL
SELECT 'battery_check_actions', 'orphan', 'user_id', count(*) FROM (
SELECT c.id, c.user_id
FROM battery_check_actions c
WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)
)
UNION ALL
SELECT 'battery_check_actions', 'orphan', 'campaign_id', count(*) FROM (
SELECT c.id, c.campaign_id
FROM battery_check_actions c
WHERE c.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_campaigns p WHERE p.campaign_id = c.campaign_id)
)
) WHERE n > 0
