-- Per applicant: the most recently created row, a null creation time newest,
-- ties to the last row in file order.  Reads experience_ordered.
SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, position_name, city AS exp_last_city,
       state_code AS exp_last_state, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY applicant_id
                                 ORDER BY created_at DESC NULLS FIRST, file_row_number DESC) AS rn
    FROM experience_ordered
) AS x
WHERE rn = 1
