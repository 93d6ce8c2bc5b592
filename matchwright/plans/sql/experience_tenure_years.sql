-- Per work-history row: parsed start, end (open or unreadable = 2025-01-01) and
-- whole days between them over 365.25, negative as 0, null without a start.
WITH parsed AS (
    SELECT applicant_id, start_date, end_date,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END, TIMESTAMP '2025-01-01 00:00:00') AS end_ts
    FROM experience
),
days AS (
    SELECT *, floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) AS d FROM parsed
)
SELECT applicant_id, start_date, end_date, start_ts, end_ts,
       CASE WHEN start_ts IS NULL THEN NULL WHEN d < 0 THEN 0.0 ELSE d END / 365.25 AS tenure_years
FROM days
