SELECT c.campaign_id, c.total_sent AS stored_sent,
       CAST(coalesce(l.n, 0) AS BIGINT) AS logged,
       c.total_sent - CAST(coalesce(l.n, 0) AS BIGINT) AS gap
FROM notification_campaigns c
LEFT JOIN (SELECT campaign_id, count(*) AS n FROM notification_logs GROUP BY campaign_id) l
  ON l.campaign_id = c.campaign_id
