-- Per applicant in any history table: history rows, views, postings viewed,
-- interest rows, positive pairs and whether a stored vector exists.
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
ids AS (SELECT CAST(applicant_id AS VARCHAR) AS applicant_id FROM experience
        UNION SELECT CAST(applicant_id AS VARCHAR) FROM job_views
        UNION SELECT CAST(applicant_id AS VARCHAR) FROM interests),
e AS (SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, count(*) AS n FROM experience GROUP BY 1),
v AS (SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, count(*) AS n, count(DISTINCT job_id) AS d
      FROM job_views GROUP BY 1),
i AS (SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, count(*) AS n FROM interests GROUP BY 1),
p AS (SELECT applicant_id, count(*) AS n FROM gt GROUP BY 1),
av AS (SELECT DISTINCT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS applicant_id FROM applicant_vectors)
SELECT ids.applicant_id, coalesce(e.n, 0) AS experience_rows, coalesce(v.n, 0) AS view_rows,
       coalesce(v.d, 0) AS postings_viewed, coalesce(i.n, 0) AS interest_rows, coalesce(p.n, 0) AS positive_pairs,
       CAST(CASE WHEN av.applicant_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_vector
FROM ids LEFT JOIN e USING (applicant_id) LEFT JOIN v USING (applicant_id) LEFT JOIN i USING (applicant_id)
LEFT JOIN p USING (applicant_id) LEFT JOIN av USING (applicant_id)
