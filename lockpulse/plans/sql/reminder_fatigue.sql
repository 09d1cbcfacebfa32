-- Each reminder against all earlier ones to the same user about the same lock.
WITH reminders AS (
  SELECT id, user_id, lock_id, sent_at,
         (SELECT max(checked_at) FROM lock_check_history h WHERE h.lock_id = n.lock_id AND h.checked_at <= n.sent_at) AS c,
         EXISTS (SELECT 1 FROM lock_check_history h WHERE h.lock_id = n.lock_id AND h.checked_at > n.sent_at
                 AND h.checked_at < n.sent_at + INTERVAL 192 HOUR) AS followed
  FROM notification_logs n WHERE sent_at IS NOT NULL
), counted AS (
  SELECT a.id, any_value(a.followed) AS followed, count(b.id) AS unanswered
  FROM reminders a LEFT JOIN reminders b
    ON b.user_id = a.user_id AND b.lock_id = a.lock_id AND b.sent_at < a.sent_at AND (a.c IS NULL OR a.c <= b.sent_at)
  GROUP BY a.id
), summed AS (
  SELECT unanswered, count(*) AS reminders, count(*) FILTER (WHERE followed) AS followed FROM counted GROUP BY unanswered
)
SELECT unanswered, reminders, followed,
       CAST(CAST((20000 * followed + reminders) // (2 * reminders) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS followed_rate
FROM summed
