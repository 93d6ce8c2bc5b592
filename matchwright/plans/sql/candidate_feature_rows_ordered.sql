-- The full feature row of every candidate row and jobs row of its posting
-- (label null): experience profile with defaults, interest text, posting city,
-- state and full text, vector similarity and flags, location flags.
WITH jv AS (
    SELECT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM job_vectors_ordered GROUP BY 1
),
av AS (
    SELECT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM applicant_vectors_ordered GROUP BY 1
),
parsed AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, city, state_code, file_row_number AS r,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END, TIMESTAMP '2025-01-01 00:00:00') AS end_ts
    FROM experience_ordered
),
d AS (SELECT *, floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) AS raw_days FROM parsed),
prof AS (
    SELECT applicant_id,
           coalesce(sum(CASE WHEN raw_days < 0 THEN 0 ELSE raw_days END), 0) / 365.25 AS exp_years_total,
           arg_max(city, r) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_city,
           arg_max(state_code, r) FILTER (WHERE NOT (state_code IS NULL OR state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_state,
           CAST(floor(date_diff('microsecond', max(end_ts), TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) AS BIGINT)
               AS exp_recency_days
    FROM d GROUP BY applicant_id
),
i AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, position_of_interest AS v, file_row_number AS r
    FROM interests_ordered
),
firsts AS (SELECT applicant_id, v, min(r) AS r FROM i WHERE NOT (v IS NULL OR v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) GROUP BY applicant_id, v),
interest AS (
    SELECT ids.applicant_id, coalesce(string_agg(firsts.v, ' ' ORDER BY firsts.r), '') AS position_of_interest
    FROM (SELECT DISTINCT applicant_id FROM i) AS ids LEFT JOIN firsts USING (applicant_id)
    GROUP BY ids.applicant_id
),
post AS (
    SELECT CAST(job_id AS VARCHAR) AS job_id, city, state_code,
           regexp_replace(concat_ws(' ', CASE WHEN (title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE title END, CASE WHEN (position IS NULL OR position IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE position END, CASE WHEN (industry IS NULL OR industry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE industry END, CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END, CASE WHEN (requirements IS NULL OR requirements IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE requirements END),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text
    FROM jobs
),
rows_ AS (
    SELECT CAST(p.applicant_id AS VARCHAR) AS applicant_id, CAST(p.job_id AS VARCHAR) AS job_id,
           CAST(NULL AS INTEGER) AS label,
           coalesce(prof.exp_years_total, 0.0) AS exp_years_total, prof.exp_last_city, prof.exp_last_state,
           coalesce(prof.exp_recency_days, 9999) AS exp_recency_days, interest.position_of_interest,
           post.city, post.state_code, post.text,
           CASE WHEN jv.v IS NULL OR av.v IS NULL OR list_dot_product(jv.v, jv.v) = 0 OR list_dot_product(av.v, av.v) = 0
                THEN 0.0
                ELSE list_dot_product(jv.v, av.v) / (sqrt(list_dot_product(jv.v, jv.v)) * sqrt(list_dot_product(av.v, av.v)))
           END AS embedding_similarity,
           CAST(jv.v IS NOT NULL AND av.v IS NOT NULL AS INTEGER) AS has_both_embeds,
           CAST(lower(CASE WHEN (post.state_code IS NULL OR post.state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.state_code END) = lower(CASE WHEN (prof.exp_last_state IS NULL OR prof.exp_last_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE prof.exp_last_state END) AS INTEGER) AS state_match,
           CAST(lower(CASE WHEN (post.city IS NULL OR post.city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.city END) = lower(CASE WHEN (prof.exp_last_city IS NULL OR prof.exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE prof.exp_last_city END) AS INTEGER) AS city_match,
           CASE WHEN (prof.exp_last_city IS NULL OR prof.exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN 0
                ELSE CAST(contains(lower(CASE WHEN (post.text IS NULL OR post.text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.text END), lower(prof.exp_last_city)) AS INTEGER) END AS location_match
    FROM candidate_pairs p
    LEFT JOIN prof ON prof.applicant_id = CAST(p.applicant_id AS VARCHAR)
    LEFT JOIN interest ON interest.applicant_id = CAST(p.applicant_id AS VARCHAR)
    LEFT JOIN post ON post.job_id = CAST(p.job_id AS VARCHAR)
    LEFT JOIN jv ON jv.id = CAST(p.job_id AS VARCHAR)
    LEFT JOIN av ON av.id = CAST(p.applicant_id AS VARCHAR)
)
SELECT *, location_match AS industry_match, location_match AS position_match FROM rows_
