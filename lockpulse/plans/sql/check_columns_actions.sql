SELECT id, 'user_id' AS column_name, 'not_null' AS rule FROM battery_check_actions WHERE user_id IS NULL
UNION ALL SELECT id, 'lock_id', 'not_null' FROM battery_check_actions WHERE lock_id IS NULL
UNION ALL SELECT id, 'campaign_id', 'bad_uuid' FROM battery_check_actions
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
