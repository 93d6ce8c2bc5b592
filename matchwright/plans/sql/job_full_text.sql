-- Posting text: title, position, industry, description, requirements; missing
-- values empty, joined by single spaces, surrounding white space removed.
SELECT CAST(job_id AS VARCHAR) AS job_id,
       regexp_replace(concat_ws(' ', CASE WHEN title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN '' ELSE title END, CASE WHEN position IS NULL OR position IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN '' ELSE position END, CASE WHEN industry IS NULL OR industry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN '' ELSE industry END, CASE WHEN job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN '' ELSE job_description END, CASE WHEN requirements IS NULL OR requirements IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null') THEN '' ELSE requirements END),
                      '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text
FROM jobs
