-- One row per posting: the greatest updated_at (null loses), ties to the last
-- row in file order.  Reads jobs_ordered (with file_row_number).
SELECT job_id, title, position, company, industry, city, state_name, state_code, job_description,
       requirements, updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC NULLS LAST, file_row_number DESC) AS rn
    FROM jobs_ordered
) AS x
WHERE rn = 1
