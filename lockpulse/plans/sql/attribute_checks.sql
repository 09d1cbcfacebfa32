WITH r AS (
  SELECT DISTINCT request_id, body, received_at FROM check_requests
), j AS (
  SELECT request_id, received_at,
         coalesce(try(json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'), false) AS obj,
         body
  FROM r
), t AS (
  SELECT request_id, received_at, obj,
         CASE WHEN obj THEN json_type(CAST(body AS JSON), '$.campaignId') END AS k0,
         CASE WHEN obj THEN json_extract_string(CAST(body AS JSON), '$.campaignId') END AS s0,
         CASE WHEN obj THEN json_type(CAST(body AS JSON), '$.userId') END AS k1,
         CASE WHEN obj THEN json_extract_string(CAST(body AS JSON), '$.userId') END AS s1,
         CASE WHEN obj THEN json_type(CAST(body AS JSON), '$.lockId') END AS k2,
         CASE WHEN obj THEN json_extract_string(CAST(body AS JSON), '$.lockId') END AS s2
  FROM j
), f AS (
  SELECT *,
         (k0 IS NULL OR k0 = 'NULL' OR (k0 = 'BOOLEAN' AND s0 = 'false') OR (k0 = 'VARCHAR' AND s0 IN ('', '0'))
          OR (k0 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND try_cast(s0 AS DOUBLE) = 0)
          OR k1 IS NULL OR k1 = 'NULL' OR (k1 = 'BOOLEAN' AND s1 = 'false') OR (k1 = 'VARCHAR' AND s1 IN ('', '0'))
          OR (k1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND try_cast(s1 AS DOUBLE) = 0)
          OR k2 IS NULL OR k2 = 'NULL' OR (k2 = 'BOOLEAN' AND s2 = 'false') OR (k2 = 'VARCHAR' AND s2 IN ('', '0'))
          OR (k2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND try_cast(s2 AS DOUBLE) = 0)) AS missing,
         CASE WHEN k0 = 'VARCHAR' AND regexp_full_match(s0, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN lower(s0) END AS c,
         CASE WHEN k1 IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(s1 AS BIGINT)
              WHEN k1 = 'DOUBLE' AND try_cast(s1 AS DOUBLE) = floor(try_cast(s1 AS DOUBLE)) AND abs(try_cast(s1 AS DOUBLE)) < 9.223372036854775807e18
                THEN CAST(try_cast(s1 AS DOUBLE) AS BIGINT)
              WHEN k1 = 'VARCHAR' AND regexp_full_match(s1, '[0-9]+') THEN try_cast(s1 AS BIGINT) END AS u,
         CASE WHEN k2 IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(s2 AS BIGINT)
              WHEN k2 = 'DOUBLE' AND try_cast(s2 AS DOUBLE) = floor(try_cast(s2 AS DOUBLE)) AND abs(try_cast(s2 AS DOUBLE)) < 9.223372036854775807e18
                THEN CAST(try_cast(s2 AS DOUBLE) AS BIGINT)
              WHEN k2 = 'VARCHAR' AND regexp_full_match(s2, '[0-9]+') THEN try_cast(s2 AS BIGINT) END AS l
  FROM t
), validated AS (
  SELECT request_id, received_at,
         CASE WHEN NOT obj THEN 'malformed_body' WHEN missing THEN 'missing_parameter'
              WHEN c IS NULL OR u IS NULL OR l IS NULL THEN 'invalid_parameter' END AS reject_reason,
         c, u, l
  FROM f
), matched AS (
  SELECT v.request_id, v.received_at, v.c, v.u, v.l, max(g.sent_at) AS sent_at
  FROM validated v
  LEFT JOIN notification_logs g
    ON lower(g.campaign_id) = v.c AND g.user_id = v.u AND g.lock_id = v.l AND g.sent_at <= v.received_at
  WHERE v.reject_reason IS NULL
  GROUP BY v.request_id, v.received_at, v.c, v.u, v.l
)
SELECT request_id AS id, c AS campaign_id, u AS user_id, l AS lock_id, received_at AS checked_at,
       CAST(((epoch_us(received_at) // 1000) - (epoch_us(sent_at) // 1000)) // 86400000 AS INTEGER) AS days_after_notification
FROM matched WHERE sent_at IS NOT NULL
