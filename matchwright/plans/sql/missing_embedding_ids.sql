-- Distinct candidate ids without a vector, numbered in text order per entity.
WITH jv AS (SELECT DISTINCT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM job_vectors),
     av AS (SELECT DISTINCT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM applicant_vectors),
     mj AS (SELECT DISTINCT CAST(job_id AS VARCHAR) AS id FROM candidate_pairs EXCEPT SELECT id FROM jv),
     ma AS (SELECT DISTINCT CAST(applicant_id AS VARCHAR) AS id FROM candidate_pairs EXCEPT SELECT id FROM av)
SELECT 'job' AS entity, id, row_number() OVER (ORDER BY id) AS position FROM mj
UNION ALL
SELECT 'applicant', id, row_number() OVER (ORDER BY id) FROM ma
