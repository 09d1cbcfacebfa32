SELECT campaign_id,
       avg(days_after_notification) AS avg_response_days,
       min(days_after_notification) AS min_response_days,
       max(days_after_notification) AS max_response_days,
       CAST(count(*) AS BIGINT) AS total_responses,
       CAST(count(*) FILTER (WHERE days_after_notification <= 1) AS BIGINT) AS same_day_responses,
       CAST(count(*) FILTER (WHERE days_after_notification <= 7) AS BIGINT) AS week_responses
FROM battery_check_actions
GROUP BY campaign_id
ORDER BY avg_response_days ASC NULLS LAST, campaign_id
