-- Running campaigns closed at the default as_of (2026-03-02 12:00 UTC) with their outcome counts.
SELECT c.campaign_id, c.campaign_type, c.created_at,
       CASE WHEN c.status = 'running' THEN TIMESTAMPTZ '2026-03-02 12:00:00+00' ELSE c.completed_at END AS completed_at,
       c.threshold_days,
       CASE WHEN c.status = 'running'
            THEN CAST((SELECT count(*) FROM send_outcomes o WHERE o.campaign_id = c.campaign_id AND o.success) AS BIGINT)
            ELSE c.total_sent END AS total_sent,
       CASE WHEN c.status = 'running'
            THEN CAST((SELECT count(*) FROM send_outcomes o WHERE o.campaign_id = c.campaign_id AND NOT o.success) AS BIGINT)
            ELSE c.total_failed END AS total_failed,
       CASE WHEN c.status = 'running' THEN 'completed' ELSE c.status END AS status
FROM notification_campaigns c
