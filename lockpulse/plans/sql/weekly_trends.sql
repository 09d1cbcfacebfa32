WITH eff AS (
  SELECT c.campaign_id, c.campaign_type, c.created_at, c.threshold_days, c.total_sent, c.total_failed,
         CAST(coalesce(k.n, 0) AS BIGINT) AS total_clicks,
         CAST(coalesce(k.u, 0) AS BIGINT) AS unique_clickers,
         CAST(coalesce(a.n, 0) AS BIGINT) AS total_battery_checks,
         CAST(coalesce(a.u, 0) AS BIGINT) AS unique_battery_checkers
  FROM notification_campaigns c
  LEFT JOIN (SELECT campaign_id, count(*) AS n, count(DISTINCT user_id) AS u
             FROM notification_clicks GROUP BY campaign_id) k ON k.campaign_id = c.campaign_id
  LEFT JOIN (SELECT campaign_id, count(*) AS n, count(DISTINCT user_id) AS u
             FROM battery_check_actions GROUP BY campaign_id) a ON a.campaign_id = c.campaign_id
), rated AS (
  SELECT *,
         CAST(CASE WHEN total_sent > 0 THEN (20000 * total_clicks + total_sent) // (2 * total_sent) ELSE 0 END AS BIGINT) AS ctr_h,
         CAST(CASE WHEN total_sent > 0 THEN (20000 * unique_battery_checkers + total_sent) // (2 * total_sent) ELSE 0 END AS BIGINT) AS conv_h
  FROM eff
), effectiveness AS (
  SELECT campaign_id, campaign_type, created_at, threshold_days, total_sent, total_failed, total_clicks,
         unique_clickers, total_battery_checks, unique_battery_checkers,
         CAST(CAST(ctr_h AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS click_through_rate,
         CAST(CAST(conv_h AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS conversion_rate,
         ctr_h, conv_h
  FROM rated
), recent AS (
  SELECT *, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS week_start
  FROM effectiveness WHERE created_at >= TIMESTAMPTZ '2026-01-05 00:00:00+00'
)
SELECT week_start, CAST(count(*) AS BIGINT) AS campaigns_count,
       CAST(sum(total_sent) AS BIGINT) AS total_sent, CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
       CAST(sum(total_battery_checks) AS BIGINT) AS total_actions,
       CAST(CAST((2 * sum(ctr_h) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS avg_ctr,
       CAST(CAST((2 * sum(conv_h) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS avg_conversion_rate,
       CAST(CAST(CASE WHEN coalesce(sum(total_sent), 0) > 0 THEN (20000 * sum(total_clicks) + sum(total_sent)) // (2 * sum(total_sent)) ELSE 0 END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS overall_ctr,
       CAST(CAST(CASE WHEN coalesce(sum(total_sent), 0) > 0 THEN (20000 * sum(total_battery_checks) + sum(total_sent)) // (2 * sum(total_sent)) ELSE 0 END AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS overall_conversion_rate
FROM recent GROUP BY week_start ORDER BY week_start DESC
