-- Every lock against every campaign week, with its latest check by then.
WITH weeks AS (
  SELECT date_trunc('week', created_at) AS week_start, max(created_at) AS t
  FROM notification_campaigns WHERE created_at IS NOT NULL GROUP BY 1
), ordered AS (
  SELECT *, lag(t) OVER (ORDER BY t) AS t0 FROM weeks
), latest AS (
  SELECT o.week_start, o.t, o.t0, l.lock_id, max(h.checked_at) AS c
  FROM ordered o, locks l JOIN lock_check_history h ON h.lock_id = l.lock_id
  WHERE h.checked_at <= o.t GROUP BY ALL
), judged AS (
  SELECT week_start, c < t - INTERVAL 720 HOUR AS stale, coalesce(c < t0 - INTERVAL 720 HOUR, false) AS still,
         EXISTS (SELECT 1 FROM lock_user_mapping m WHERE m.lock_id = latest.lock_id AND m.fcm_id IS NOT NULL) AS reachable
  FROM latest
)
SELECT o.week_start, count(*) FILTER (WHERE stale) AS stale_locks, count(*) FILTER (WHERE stale AND still) AS still_stale,
       count(*) FILTER (WHERE stale AND still AND NOT reachable) AS still_stale_unreachable
FROM ordered o LEFT JOIN judged j USING (week_start) GROUP BY o.week_start
