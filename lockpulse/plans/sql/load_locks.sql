-- ISO-8601 forms gated by pattern, then parsed by DuckDB's own timestamp cast (default as_of 2026-03-02 12:00 UTC, 30 days).
WITH parsed AS (
  SELECT lock_id,
         CASE WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') || 'T00:00:00Z' AS TIMESTAMPTZ)
              WHEN regexp_full_match(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN try_cast(regexp_replace(battery_check_timestamp, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ)
         END AS battery_check_timestamp
  FROM locks
), stale AS (
  SELECT * FROM parsed WHERE battery_check_timestamp < TIMESTAMPTZ '2026-01-31 12:00:00+00'
)
SELECT lock_id, battery_check_timestamp FROM parsed
