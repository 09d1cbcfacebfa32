WITH open_reports AS (
  SELECT DISTINCT fcm_id FROM send_outcomes WHERE lower(error) = 'token_unregistered'
), old_reports AS (
  SELECT fcm_id, max(failed_at) AS failed_at FROM failed_sends WHERE lower(error) = 'token_unregistered' AND failed_at IS NOT NULL GROUP BY fcm_id
), dead AS (
  SELECT fcm_id FROM open_reports
  UNION
  SELECT fcm_id FROM old_reports r WHERE NOT EXISTS (SELECT 1 FROM notification_logs n WHERE n.fcm_id = r.fcm_id AND n.sent_at > r.failed_at)
  EXCEPT SELECT fcm_id FROM send_outcomes WHERE success
)
SELECT mapping_id, lock_id, user_id, fcm_id,
       EXISTS (SELECT 1 FROM lock_user_mapping o WHERE o.lock_id = m.lock_id AND o.fcm_id IS NOT NULL
               AND o.fcm_id NOT IN (SELECT fcm_id FROM dead)) AS lock_reachable
FROM lock_user_mapping m WHERE fcm_id IN (SELECT fcm_id FROM dead)
