-- Encoder input: title and description per jobs row; position name and
-- description of each applicant's latest-ended row (unparsed ends last, ties to
-- the earliest row in file order).  Missing values empty, nothing trimmed.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id
                                     ORDER BY CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END DESC NULLS LAST, file_row_number) AS rn
        FROM experience_ordered
    ) AS x
    WHERE rn = 1
)
SELECT 'job' AS entity, CAST(job_id AS VARCHAR) AS id,
       concat(CASE WHEN (title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE title END, ' ', CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END) AS text
FROM jobs
UNION ALL
SELECT 'applicant', CAST(applicant_id AS VARCHAR), concat(CASE WHEN (position_name IS NULL OR position_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE position_name END, ' ', CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END)
FROM latest
