SELECT outcome_id, campaign_id, user_id, lock_id, fcm_id, sent_at, 'sent' AS status
FROM send_outcomes
WHERE success
