-- Candidate rows (repeats included) whose posting / applicant has no vector.
WITH jv AS (SELECT DISTINCT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM job_vectors),
     av AS (SELECT DISTINCT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM applicant_vectors),
     flags AS (
        SELECT jv.id IS NULL AS miss_job, av.id IS NULL AS miss_app
        FROM candidate_pairs p
        LEFT JOIN jv ON jv.id = CAST(p.job_id AS VARCHAR)
        LEFT JOIN av ON av.id = CAST(p.applicant_id AS VARCHAR)
     ),
     agg AS (
        SELECT count(*) AS total_rows, count(*) FILTER (WHERE miss_job) AS miss_job,
               count(*) FILTER (WHERE miss_app) AS miss_app
        FROM flags
     )
SELECT 'job' AS entity, total_rows, miss_job AS missing_rows,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * miss_job / total_rows END AS missing_pct FROM agg
UNION ALL
SELECT 'applicant', total_rows, miss_app,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE 100.0 * miss_app / total_rows END FROM agg
