-- Every view with each matching posting row and posting-text row (left joins).
SELECT v.applicant_id, v.job_id, v.title AS view_title, v.company AS view_company, v.view_start, v.view_end,
       j.title AS job_title, j.company AS job_company, j.industry, j.city AS job_city,
       j.state_code AS job_state_code, t.text
FROM job_views v
LEFT JOIN jobs j ON j.job_id = v.job_id
LEFT JOIN job_text t ON t.job_id = v.job_id
