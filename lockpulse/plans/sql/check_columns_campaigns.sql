SELECT campaign_id, 'campaign_type' AS column_name, 'not_null' AS rule FROM notification_campaigns WHERE campaign_type IS NULL
UNION ALL SELECT campaign_id, 'threshold_days', 'not_null' FROM notification_campaigns WHERE threshold_days IS NULL
UNION ALL SELECT campaign_id, 'campaign_id', 'bad_uuid' FROM notification_campaigns
  WHERE campaign_id IS NOT NULL AND NOT regexp_full_match(campaign_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT campaign_id, 'campaign_type', 'too_long' FROM notification_campaigns WHERE length(campaign_type) > 50
UNION ALL SELECT campaign_id, 'status', 'too_long' FROM notification_campaigns WHERE length(status) > 20
