-- Views and distinct viewers per posting and clock hour of view_start.
SELECT job_id, date_trunc('hour', view_start) AS window_start,
       date_trunc('hour', view_start) + INTERVAL 1 HOUR AS window_end,
       count(*) AS views, count(DISTINCT applicant_id) AS viewers
FROM job_views
WHERE view_start IS NOT NULL
GROUP BY job_id, date_trunc('hour', view_start)
