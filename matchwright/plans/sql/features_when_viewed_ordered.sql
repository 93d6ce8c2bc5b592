-- Feature row of each applicant's first view of a posting, from rows recorded at
-- or before that moment.  Reads the tables with their file_row_number.
WITH pairs AS (
    SELECT applicant_id, job_id, min(view_start) AS viewed_at FROM job_views WHERE view_start IS NOT NULL GROUP BY ALL
),
history AS (
    SELECT p.applicant_id, p.job_id, p.viewed_at, e.city, e.state_code, e.file_row_number AS r,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END, p.viewed_at) AS end_ts
    FROM pairs p JOIN experience_ordered e ON e.applicant_id = p.applicant_id AND e.created_at <= p.viewed_at
),
profile AS (
    SELECT applicant_id, job_id,
           coalesce(sum(greatest(floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0), 0)) FILTER (WHERE start_ts IS NOT NULL), 0) / 365.25 AS years,
           arg_max(city, r) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS city,
           arg_max(state_code, r) FILTER (WHERE NOT (state_code IS NULL OR state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS state,
           CAST(floor(date_diff('microsecond', max(end_ts), any_value(viewed_at)) / 86400000000.0) AS BIGINT) AS recency
    FROM history GROUP BY applicant_id, job_id
),
stated AS (
    SELECT p.applicant_id, p.job_id, i.position_of_interest AS v, min(i.file_row_number) AS r,
           NOT (v IS NULL OR v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) AS present
    FROM pairs p JOIN interests_ordered i ON i.applicant_id = p.applicant_id AND i.created_at <= p.viewed_at
    GROUP BY p.applicant_id, p.job_id, i.position_of_interest
),
interest AS (
    SELECT applicant_id, job_id, coalesce(string_agg(v, ' ' ORDER BY r) FILTER (WHERE present), '') AS position_of_interest
    FROM stated GROUP BY applicant_id, job_id
),
versions AS (
    SELECT p.applicant_id, p.job_id, j.updated_at,
           regexp_replace(concat_ws(' ', CASE WHEN (title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE title END, CASE WHEN (position IS NULL OR position IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE position END, CASE WHEN (industry IS NULL OR industry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE industry END, CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END, CASE WHEN (requirements IS NULL OR requirements IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE requirements END),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text
    FROM pairs p JOIN jobs_ordered j ON j.job_id = p.job_id AND j.updated_at <= p.viewed_at
    QUALIFY row_number() OVER (PARTITION BY p.applicant_id, p.job_id ORDER BY j.updated_at DESC, j.file_row_number DESC) = 1
)
SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, CAST(job_id AS VARCHAR) AS job_id, viewed_at, coalesce(years, 0) AS exp_years_total,
       city AS exp_last_city, state AS exp_last_state, coalesce(recency, 9999) AS exp_recency_days, position_of_interest,
       updated_at AS posting_updated_at, text,
       CASE WHEN city IS NULL THEN 0
            ELSE CAST(contains(lower(CASE WHEN (text IS NULL OR text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE text END), lower(city)) AS INTEGER) END AS location_match
FROM pairs LEFT JOIN profile USING (applicant_id, job_id) LEFT JOIN interest USING (applicant_id, job_id) LEFT JOIN versions USING (applicant_id, job_id)
