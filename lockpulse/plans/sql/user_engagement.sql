-- Written as the fan-out join of logs, clicks and actions, with DISTINCT and MAX hiding the fan-out.
SELECT l.user_id,
       CAST(count(DISTINCT l.campaign_id) AS BIGINT) AS campaigns_received,
       CAST(count(DISTINCT c.campaign_id) AS BIGINT) AS campaigns_clicked,
       CAST(count(DISTINCT a.campaign_id) AS BIGINT) AS campaigns_acted_upon,
       max(l.sent_at) AS last_notification_received,
       max(c.clicked_at) AS last_click,
       max(a.checked_at) AS last_battery_check
FROM notification_logs l
LEFT JOIN notification_clicks c ON c.user_id = l.user_id AND c.campaign_id = l.campaign_id
LEFT JOIN battery_check_actions a ON a.user_id = l.user_id AND a.campaign_id = l.campaign_id
GROUP BY l.user_id
