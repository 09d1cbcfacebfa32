-- Funnel per logged campaign, written with EXISTS lookups per recipient.
WITH r AS (
  SELECT DISTINCT campaign_id, user_id FROM notification_logs WHERE campaign_id IS NOT NULL
), f AS (
  SELECT r.campaign_id, r.user_id,
         EXISTS (SELECT 1 FROM notification_clicks c WHERE c.campaign_id = r.campaign_id AND c.user_id = r.user_id) AS clicked,
         EXISTS (SELECT 1 FROM battery_check_actions a WHERE a.campaign_id = r.campaign_id AND a.user_id = r.user_id) AS checked,
         (SELECT min(clicked_at) FROM notification_clicks c WHERE c.campaign_id = r.campaign_id AND c.user_id = r.user_id) AS first_click,
         (SELECT max(checked_at) FROM battery_check_actions a WHERE a.campaign_id = r.campaign_id AND a.user_id = r.user_id) AS last_check
  FROM r
), g AS (
  SELECT campaign_id, count(*) AS recipients,
         count(*) FILTER (WHERE clicked) AS clickers,
         count(*) FILTER (WHERE checked) AS checkers,
         count(*) FILTER (WHERE clicked AND checked AND last_check >= first_click) AS clicked_then_checked,
         count(*) FILTER (WHERE checked AND NOT clicked) AS checked_without_click
  FROM f GROUP BY campaign_id
)
SELECT campaign_id, CAST(recipients AS BIGINT) AS recipients, CAST(clickers AS BIGINT) AS clickers,
       CAST(checkers AS BIGINT) AS checkers, CAST(clicked_then_checked AS BIGINT) AS clicked_then_checked,
       CAST(checked_without_click AS BIGINT) AS checked_without_click,
       CAST(CAST((20000 * clickers + recipients) // (2 * recipients) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS click_rate,
       CAST(CAST((20000 * checkers + recipients) // (2 * recipients) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS check_rate
FROM g
