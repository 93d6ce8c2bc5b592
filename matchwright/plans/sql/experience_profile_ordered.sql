-- Per applicant: summed whole days / 365.25, last non-missing city and state in
-- file order, days from the latest effective end to 2025-01-01.  Reads
-- experience_ordered: the experience table with its file_row_number.
WITH parsed AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, city, state_code, file_row_number AS r,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END, TIMESTAMP '2025-01-01 00:00:00') AS end_ts
    FROM experience_ordered
),
d AS (
    SELECT *, floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) AS raw_days FROM parsed
)
SELECT applicant_id,
       coalesce(sum(CASE WHEN raw_days < 0 THEN 0 ELSE raw_days END), 0) / 365.25 AS exp_years_total,
       arg_max(city, r) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_city,
       arg_max(state_code, r) FILTER (WHERE NOT (state_code IS NULL OR state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_state,
       CAST(floor(date_diff('microsecond', max(end_ts), TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) AS BIGINT)
           AS exp_recency_days
FROM d GROUP BY applicant_id
