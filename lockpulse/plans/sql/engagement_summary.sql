WITH ue AS (
  SELECT l.user_id,
         count(DISTINCT l.campaign_id) AS r, count(DISTINCT c.campaign_id) AS k, count(DISTINCT a.campaign_id) AS a
  FROM notification_logs l
  LEFT JOIN notification_clicks c ON c.user_id = l.user_id AND c.campaign_id = l.campaign_id
  LEFT JOIN battery_check_actions a ON a.user_id = l.user_id AND a.campaign_id = l.campaign_id
  GROUP BY l.user_id
), t AS (
  SELECT count(*) AS n, sum(r) AS sr, sum(k) AS sk, sum(a) AS sa,
         count(*) FILTER (WHERE k > 0) AS uk, count(*) FILTER (WHERE a > 0) AS ua
  FROM ue
)
SELECT CAST(n AS BIGINT) AS total_users,
       CASE WHEN n > 0 THEN CAST(CAST((200 * sr + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_campaigns_per_user,
       CASE WHEN n > 0 THEN CAST(CAST((200 * sk + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_clicks_per_user,
       CASE WHEN n > 0 THEN CAST(CAST((200 * sa + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_actions_per_user,
       CAST(uk AS BIGINT) AS users_who_clicked,
       CAST(ua AS BIGINT) AS users_who_acted,
       CASE WHEN n > 0 THEN CAST(CAST((20000 * uk + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS user_click_rate,
       CASE WHEN n > 0 THEN CAST(CAST((20000 * ua + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) END AS user_action_rate
FROM t
