-- Per posting: view rows, distinct viewers, positive pairs, candidate pair rows.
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
ids AS (SELECT DISTINCT CAST(job_id AS VARCHAR) AS job_id FROM jobs),
v AS (SELECT CAST(job_id AS VARCHAR) AS job_id, count(*) AS views, count(DISTINCT applicant_id) AS viewers
      FROM job_views GROUP BY 1),
p AS (SELECT job_id, count(*) AS positive_pairs FROM gt GROUP BY 1),
c AS (SELECT CAST(job_id AS VARCHAR) AS job_id, count(*) AS candidate_pairs FROM candidate_pairs GROUP BY 1)
SELECT ids.job_id, coalesce(v.views, 0) AS views, coalesce(v.viewers, 0) AS viewers,
       coalesce(p.positive_pairs, 0) AS positive_pairs, coalesce(c.candidate_pairs, 0) AS candidate_pairs
FROM ids LEFT JOIN v USING (job_id) LEFT JOIN p USING (job_id) LEFT JOIN c USING (job_id)
