-- Each send compared with the send before it through correlated lookups, instead of one ordered window.
WITH s AS (
  SELECT user_id, lock_id, sent_at FROM notification_logs WHERE sent_at IS NOT NULL
), marked AS (
  SELECT s.user_id, s.lock_id, s.sent_at,
         (SELECT max(p.sent_at) FROM s p
           WHERE p.user_id = s.user_id AND p.lock_id = s.lock_id AND p.sent_at < s.sent_at) AS prev_send
  FROM s
), flagged AS (
  SELECT m.*,
         m.prev_send IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM battery_check_actions a
           WHERE a.user_id = m.user_id AND a.lock_id = m.lock_id AND a.checked_at IS NOT NULL
             AND a.checked_at > m.prev_send AND a.checked_at <= m.sent_at) AS unheeded
  FROM marked m
)
SELECT user_id, lock_id, CAST(count(*) AS BIGINT) AS reminders,
       CAST(count(*) FILTER (WHERE unheeded) AS BIGINT) AS repeats_without_check,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM flagged
GROUP BY user_id, lock_id
HAVING count(*) FILTER (WHERE unheeded) > 0
