-- Click ingestion written with DuckDB string functions and EXISTS lookups.
WITH r AS (
  SELECT DISTINCT * FROM click_requests
), p AS (
  SELECT *, regexp_replace(split_part(path, '?', 1), '/$', '') AS stripped FROM r
), s AS (
  SELECT *, regexp_full_match(stripped, '/track-click/[^/]*/[^/]*') AS shaped,
         coalesce(try(url_decode(regexp_extract(stripped, '^/track-click/([^/]*)/([^/]*)$', 1))), regexp_extract(stripped, '^/track-click/([^/]*)/([^/]*)$', 1)) AS cseg,
         coalesce(try(url_decode(regexp_extract(stripped, '^/track-click/([^/]*)/([^/]*)$', 2))), regexp_extract(stripped, '^/track-click/([^/]*)/([^/]*)$', 2)) AS useg
  FROM p
), v AS (
  SELECT *,
         CASE WHEN shaped AND regexp_full_match(cseg, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN lower(cseg) END AS cid,
         CASE WHEN shaped THEN regexp_extract(useg, '^([0-9]+)', 1) END AS digits
  FROM s
), d AS (
  SELECT v.*,
         CASE WHEN cid IS NULL OR digits IS NULL OR digits = '' THEN 'bad_path'
              WHEN NOT EXISTS (SELECT 1 FROM notification_campaigns c WHERE c.campaign_id = v.cid) THEN 'unknown_campaign'
              WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = try_cast(v.digits AS BIGINT)) THEN 'unknown_user'
         END AS reject_reason
  FROM v
)
SELECT request_id AS id, cid AS campaign_id, try_cast(digits AS BIGINT) AS user_id, received_at AS clicked_at,
       CASE WHEN x_forwarded_for IS NULL OR trim(split_part(x_forwarded_for, ',', 1)) = '' THEN remote_address
            ELSE trim(split_part(x_forwarded_for, ',', 1)) END AS ip_address,
       user_agent
FROM d WHERE reject_reason IS NULL
