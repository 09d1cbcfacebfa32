SELECT c.campaign_id,
       CAST(count(o.outcome_id) FILTER (WHERE o.success) AS BIGINT) AS total_sent,
       CAST(count(o.outcome_id) FILTER (WHERE NOT o.success) AS BIGINT) AS total_failed
FROM notification_campaigns c
LEFT JOIN send_outcomes o ON o.campaign_id = c.campaign_id
WHERE c.status = 'running'
GROUP BY c.campaign_id
