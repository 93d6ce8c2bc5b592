-- Every distinct view pair, label 1, with its least non-null view start.
SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, CAST(job_id AS VARCHAR) AS job_id,
       CAST(1 AS INTEGER) AS label, min(view_start) AS first_view_start
FROM job_views
GROUP BY applicant_id, job_id
