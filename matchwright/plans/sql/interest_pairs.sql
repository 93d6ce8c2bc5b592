-- Distinct interest-title positive pairs, label 1.
SELECT DISTINCT CAST(i.applicant_id AS VARCHAR) AS applicant_id, CAST(j.job_id AS VARCHAR) AS job_id,
       CAST(1 AS INTEGER) AS label
FROM interests i
JOIN jobs j
  ON lower(regexp_replace(i.position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
   = lower(regexp_replace(j.title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
WHERE i.position_of_interest IS NOT NULL AND j.title IS NOT NULL
  AND i.applicant_id IS NOT NULL AND j.job_id IS NOT NULL
