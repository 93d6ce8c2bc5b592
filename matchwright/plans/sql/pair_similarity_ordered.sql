-- Cosine of the two stored vectors (last row per trimmed id in file order) for
-- every candidate row, 0.0 when one is missing or all zero, and the flag.
-- Reads job_vectors_ordered / applicant_vectors_ordered (with file_row_number).
-- Cosine does not depend on the order of dimensions, so table order is used.
WITH jv AS (
    SELECT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM job_vectors_ordered GROUP BY 1
),
av AS (
    SELECT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM applicant_vectors_ordered GROUP BY 1
)
SELECT CAST(p.applicant_id AS VARCHAR) AS applicant_id, CAST(p.job_id AS VARCHAR) AS job_id,
       CASE WHEN jv.v IS NULL OR av.v IS NULL OR list_dot_product(jv.v, jv.v) = 0 OR list_dot_product(av.v, av.v) = 0
            THEN 0.0
            ELSE list_dot_product(jv.v, av.v) / (sqrt(list_dot_product(jv.v, jv.v)) * sqrt(list_dot_product(av.v, av.v))) END AS embedding_similarity,
       CAST(jv.v IS NOT NULL AND av.v IS NOT NULL AS INTEGER) AS has_both_embeds
FROM candidate_pairs p
LEFT JOIN jv ON jv.id = CAST(p.job_id AS VARCHAR)
LEFT JOIN av ON av.id = CAST(p.applicant_id AS VARCHAR)
