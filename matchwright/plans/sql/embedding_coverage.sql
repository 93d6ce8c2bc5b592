-- Distinct ids the ground-truth pairs need, the vector tables hold, and that
-- lack a vector, with those also absent from their source table.
WITH view_pairs AS (
    SELECT DISTINCT CAST(applicant_id AS VARCHAR) AS applicant_id, CAST(job_id AS VARCHAR) AS job_id
    FROM job_views WHERE applicant_id IS NOT NULL AND job_id IS NOT NULL
),
interest_pairs AS (
    SELECT DISTINCT CAST(i.applicant_id AS VARCHAR) AS applicant_id, CAST(j.job_id AS VARCHAR) AS job_id
    FROM interests i
    JOIN jobs j
      ON lower(regexp_replace(i.position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
       = lower(regexp_replace(j.title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
    WHERE i.position_of_interest IS NOT NULL AND j.title IS NOT NULL
      AND i.applicant_id IS NOT NULL AND j.job_id IS NOT NULL
),
gt AS (SELECT * FROM view_pairs UNION SELECT * FROM interest_pairs),
need_j AS (SELECT DISTINCT job_id AS id FROM gt),
need_a AS (SELECT DISTINCT applicant_id AS id FROM gt),
held_j AS (SELECT DISTINCT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM job_vectors),
held_a AS (SELECT DISTINCT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id FROM applicant_vectors),
src_j AS (SELECT DISTINCT CAST(job_id AS VARCHAR) AS id FROM jobs),
src_a AS (SELECT DISTINCT CAST(applicant_id AS VARCHAR) AS id FROM experience),
miss_j AS (SELECT id FROM need_j EXCEPT SELECT id FROM held_j),
miss_a AS (SELECT id FROM need_a EXCEPT SELECT id FROM held_a)
SELECT 'job' AS entity, (SELECT count(*) FROM need_j) AS needed, (SELECT count(*) FROM held_j) AS held,
       (SELECT count(*) FROM miss_j) AS missing,
       (SELECT count(*) FROM (SELECT id FROM miss_j EXCEPT SELECT id FROM src_j) AS x) AS missing_not_in_source
UNION ALL
SELECT 'applicant', (SELECT count(*) FROM need_a), (SELECT count(*) FROM held_a), (SELECT count(*) FROM miss_a),
       (SELECT count(*) FROM (SELECT id FROM miss_a EXCEPT SELECT id FROM src_a) AS x)
