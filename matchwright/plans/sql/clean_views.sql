-- Each distinct view row with a view start, once.
SELECT DISTINCT applicant_id, job_id, title, company, view_start, view_end
FROM job_views WHERE view_start IS NOT NULL
