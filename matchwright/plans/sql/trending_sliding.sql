-- Top five postings by views in each one-hour window starting every 15 minutes.
WITH starts AS (
    SELECT job_id, unnest([time_bucket(INTERVAL 15 MINUTE, view_start),
                           time_bucket(INTERVAL 15 MINUTE, view_start) - INTERVAL 15 MINUTE,
                           time_bucket(INTERVAL 15 MINUTE, view_start) - INTERVAL 30 MINUTE,
                           time_bucket(INTERVAL 15 MINUTE, view_start) - INTERVAL 45 MINUTE]) AS window_start
    FROM job_views WHERE view_start IS NOT NULL
),
counts AS (SELECT window_start, job_id, count(*) AS views FROM starts GROUP BY window_start, job_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, job_id) AS rank FROM counts
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, CAST(rank AS INTEGER) AS rank, job_id, views
FROM ranked WHERE rank <= 5
