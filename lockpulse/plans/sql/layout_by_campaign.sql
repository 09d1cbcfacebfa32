SELECT 'notification_logs' AS table_name, campaign_id, count(*) AS rows FROM notification_logs GROUP BY campaign_id
UNION ALL SELECT 'notification_clicks', campaign_id, count(*) FROM notification_clicks GROUP BY campaign_id
UNION ALL SELECT 'battery_check_actions', campaign_id, count(*) FROM battery_check_actions GROUP BY campaign_id
