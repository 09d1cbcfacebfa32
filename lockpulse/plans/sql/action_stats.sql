SELECT campaign_id,
       CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_actors
FROM battery_check_actions
GROUP BY campaign_id
