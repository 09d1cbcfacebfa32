SELECT id, 'user_id' AS column_name, 'not_null' AS rule FROM notification_logs WHERE user_id IS NULL
UNION ALL SELECT id, 'lock_id', 'not_null' FROM notification_logs WHERE lock_id IS NULL
UNION ALL SELECT id, 'fcm_id', 'not_null' FROM notification_logs WHERE fcm_id IS NULL
UNION ALL SELECT id, 'campaign_id', 'bad_uuid' FROM notification_logs
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT id, 'fcm_id', 'too_long' FROM notification_logs WHERE length(fcm_id) > 255
UNION ALL SELECT id, 'status', 'too_long' FROM notification_logs WHERE length(status) > 20
