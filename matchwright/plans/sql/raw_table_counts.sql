-- Row and column counts of the five raw tables.
SELECT 'jobs' AS table_name, (SELECT count(*) FROM jobs) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'jobs') AS column_count
UNION ALL
SELECT 'experience', (SELECT count(*) FROM experience),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'experience')
UNION ALL
SELECT 'job_text', (SELECT count(*) FROM job_text),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'job_text')
UNION ALL
SELECT 'job_views', (SELECT count(*) FROM job_views),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'job_views')
UNION ALL
SELECT 'interests', (SELECT count(*) FROM interests),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'interests')
