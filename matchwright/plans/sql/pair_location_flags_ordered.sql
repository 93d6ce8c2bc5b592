-- Location flags per candidate row and jobs row, from the experience profile's
-- last city and state (file order) and the full posting text.
WITH prof AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id,
           arg_max(city, file_row_number) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_city,
           arg_max(state_code, file_row_number) FILTER (WHERE NOT (state_code IS NULL OR state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS exp_last_state
    FROM experience_ordered GROUP BY 1
),
post AS (
    SELECT CAST(job_id AS VARCHAR) AS job_id, city, state_code,
           regexp_replace(concat_ws(' ', CASE WHEN (title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE title END, CASE WHEN (position IS NULL OR position IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE position END, CASE WHEN (industry IS NULL OR industry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE industry END, CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END, CASE WHEN (requirements IS NULL OR requirements IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE requirements END),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text
    FROM jobs
),
p AS (SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, CAST(job_id AS VARCHAR) AS job_id FROM candidate_pairs)
SELECT p.applicant_id, p.job_id,
       CAST(lower(CASE WHEN (post.state_code IS NULL OR post.state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.state_code END) = lower(CASE WHEN (prof.exp_last_state IS NULL OR prof.exp_last_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE prof.exp_last_state END) AS INTEGER) AS state_match,
       CAST(lower(CASE WHEN (post.city IS NULL OR post.city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.city END) = lower(CASE WHEN (prof.exp_last_city IS NULL OR prof.exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE prof.exp_last_city END) AS INTEGER) AS city_match,
       CASE WHEN (prof.exp_last_city IS NULL OR prof.exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN 0
            ELSE CAST(contains(lower(CASE WHEN (post.text IS NULL OR post.text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.text END), lower(prof.exp_last_city)) AS INTEGER) END AS location_match
FROM p LEFT JOIN post ON post.job_id = p.job_id LEFT JOIN prof ON prof.applicant_id = p.applicant_id
