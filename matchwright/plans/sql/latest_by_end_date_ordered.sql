-- Per applicant: the row with the greatest parsed end date; unparsed ends rank
-- last; ties to the earliest row in file order.  Reads experience_ordered.
SELECT applicant_id, position_name, employer_name, city, state_name, state_code, start_date, end_date,
       job_description, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY applicant_id
                                 ORDER BY CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END DESC NULLS LAST, file_row_number) AS rn
    FROM experience_ordered
) AS x
WHERE rn = 1
