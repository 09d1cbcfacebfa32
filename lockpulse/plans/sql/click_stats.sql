SELECT campaign_id,
       CAST(count(*) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_clickers
FROM notification_clicks
GROUP BY campaign_id
