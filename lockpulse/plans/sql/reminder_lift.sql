-- Every lock against every campaign, with its latest check by then and whether one came within the week.
WITH latest AS (
  SELECT c.campaign_id, l.lock_id,
         max(h.checked_at) FILTER (WHERE h.checked_at <= c.created_at) < any_value(c.created_at - to_hours(24 * c.threshold_days)) AS stale,
         bool_or(h.checked_at > c.created_at AND h.checked_at < c.created_at + INTERVAL 192 HOUR) AS checked
  FROM notification_campaigns c, locks l JOIN lock_check_history h ON h.lock_id = l.lock_id
  WHERE c.created_at IS NOT NULL AND h.checked_at IS NOT NULL GROUP BY ALL
), told AS (
  SELECT *, EXISTS (SELECT 1 FROM notification_logs n WHERE n.campaign_id = latest.campaign_id AND n.lock_id = latest.lock_id) AS told
  FROM latest WHERE stale
), counted AS (
  SELECT c.campaign_id, count(*) FILTER (WHERE told) AS a, count(*) FILTER (WHERE told AND checked) AS b,
         count(*) FILTER (WHERE NOT told) AS x, count(*) FILTER (WHERE NOT told AND checked) AS y
  FROM notification_campaigns c LEFT JOIN told t USING (campaign_id) WHERE c.created_at IS NOT NULL GROUP BY c.campaign_id
), rated AS (
  SELECT *, CASE WHEN a > 0 THEN (20000 * b + a) // (2 * a) ELSE 0 END AS p, CASE WHEN x > 0 THEN (20000 * y + x) // (2 * x) ELSE 0 END AS q
  FROM counted
)
SELECT campaign_id, a AS told_locks, b AS told_checked, x AS untold_locks, y AS untold_checked,
       CAST(CAST(p AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS told_rate, CAST(CAST(q AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS untold_rate,
       CASE WHEN a > 0 AND x > 0 THEN CAST(CAST(p - q AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) END AS lift
FROM rated
