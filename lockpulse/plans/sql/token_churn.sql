-- The current token picked with DISTINCT ON instead of a ranked window.
WITH cur AS (
  SELECT DISTINCT ON (lock_id, user_id) lock_id, user_id, fcm_id AS current_token
  FROM lock_user_mapping
  ORDER BY lock_id, user_id, updated_at DESC NULLS LAST, mapping_id DESC NULLS LAST
), j AS (
  SELECT l.campaign_id, l.user_id, l.fcm_id, c.current_token, c.lock_id IS NOT NULL AS mapped
  FROM notification_logs l LEFT JOIN cur c ON c.lock_id = l.lock_id AND c.user_id = l.user_id
  WHERE l.campaign_id IS NOT NULL
)
SELECT campaign_id,
       CAST(count(*) AS BIGINT) AS logged_rows,
       CAST(count(*) FILTER (WHERE mapped AND fcm_id IS DISTINCT FROM current_token) AS BIGINT) AS stale_token_rows,
       CAST(count(*) FILTER (WHERE NOT mapped) AS BIGINT) AS unmapped_rows,
       CAST(count(DISTINCT CASE WHEN mapped AND fcm_id IS DISTINCT FROM current_token THEN user_id END) AS BIGINT) AS users_with_stale_token
FROM j GROUP BY campaign_id
