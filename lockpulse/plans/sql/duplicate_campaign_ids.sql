SELECT campaign_id, CAST(count(*) AS BIGINT) AS rows
FROM notification_campaigns
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
HAVING count(*) > 1
