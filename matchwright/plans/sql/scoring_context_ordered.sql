-- Candidate rows with each matching posting-text row and the location of the
-- applicant's most recently created work-history row (null creation newest,
-- ties to the last row in file order).  Reads experience_ordered.
WITH latest AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, city AS exp_last_city, state_code AS exp_last_state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id
                                     ORDER BY created_at DESC NULLS FIRST, file_row_number DESC) AS rn
        FROM experience_ordered
    ) AS x
    WHERE rn = 1
)
SELECT CAST(p.applicant_id AS VARCHAR) AS applicant_id, CAST(p.job_id AS VARCHAR) AS job_id,
       t.city, t.state_code, t.text, l.exp_last_city, l.exp_last_state
FROM candidate_pairs p
LEFT JOIN job_text t ON t.job_id = p.job_id
LEFT JOIN latest l ON l.applicant_id = CAST(p.applicant_id AS VARCHAR)
