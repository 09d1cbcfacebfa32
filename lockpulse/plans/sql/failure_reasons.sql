WITH failures AS (
  SELECT campaign_id, user_id, lock_id, error FROM failed_sends
  UNION ALL SELECT campaign_id, user_id, lock_id, error FROM send_outcomes WHERE NOT success
), named AS (
  SELECT *, coalesce(nullif(lower(split_part(error, ':', 1)), ''), 'unknown') AS reason,
         EXISTS (SELECT 1 FROM notification_logs n WHERE n.campaign_id = f.campaign_id AND n.lock_id = f.lock_id)
         OR EXISTS (SELECT 1 FROM send_outcomes o WHERE o.success AND o.campaign_id = f.campaign_id AND o.lock_id = f.lock_id) AS told
  FROM failures f
)
SELECT campaign_id, reason, count(*) AS failures, count(DISTINCT user_id) AS users, count(DISTINCT lock_id) AS locks,
       CASE WHEN campaign_id IS NOT NULL THEN count(DISTINCT lock_id) FILTER (WHERE NOT told) END AS untold_locks
FROM named GROUP BY campaign_id, reason
