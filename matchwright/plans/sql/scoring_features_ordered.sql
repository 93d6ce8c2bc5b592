-- The row-based scorer's four features for candidate rows whose applicant and
-- posting both have a stored vector: cosine, location flags from the
-- posting-text row and the latest-created location, and default experience
-- values.  Reads experience_ordered and the *_vectors_ordered views.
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
latest AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, city AS exp_last_city, state_code AS exp_last_state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id
                                     ORDER BY created_at DESC NULLS FIRST, file_row_number DESC) AS rn
        FROM experience_ordered
    ) AS x
    WHERE rn = 1
),
ctx AS (
    SELECT CAST(p.applicant_id AS VARCHAR) AS a, CAST(p.job_id AS VARCHAR) AS j,
           t.city, t.state_code, t.text, l.exp_last_city, l.exp_last_state
    FROM candidate_pairs p
    LEFT JOIN job_text t ON t.job_id = p.job_id
    LEFT JOIN latest l ON l.applicant_id = CAST(p.applicant_id AS VARCHAR)
)
SELECT a AS applicant_id, j AS job_id,
       CASE WHEN list_dot_product(jv.v, jv.v) = 0 OR list_dot_product(av.v, av.v) = 0 THEN 0.0
            ELSE list_dot_product(jv.v, av.v) / (sqrt(list_dot_product(jv.v, jv.v)) * sqrt(list_dot_product(av.v, av.v)))
       END AS embedding_similarity,
       CAST(lower(CASE WHEN (state_code IS NULL OR state_code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE state_code END) = lower(CASE WHEN (exp_last_state IS NULL OR exp_last_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE exp_last_state END) AS INTEGER) AS state_match,
       CAST(lower(CASE WHEN (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE city END) = lower(CASE WHEN (exp_last_city IS NULL OR exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE exp_last_city END) AS INTEGER) AS city_match,
       CASE WHEN (exp_last_city IS NULL OR exp_last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN 0
            ELSE CAST(contains(lower(CASE WHEN (text IS NULL OR text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE text END), lower(exp_last_city)) AS INTEGER) END AS location_match,
       0.0 AS exp_years_total, CAST(9999 AS BIGINT) AS exp_recency_days
FROM ctx JOIN jv ON jv.id = j JOIN av ON av.id = a
