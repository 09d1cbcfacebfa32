SELECT c.id, c.campaign_id
FROM battery_check_actions c
WHERE c.campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_campaigns p WHERE p.campaign_id = c.campaign_id)
