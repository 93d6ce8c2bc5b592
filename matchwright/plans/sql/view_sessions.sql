-- Sessions per applicant: consecutive views less than 30 minutes apart.
WITH v AS (SELECT applicant_id, job_id, view_start FROM job_views WHERE view_start IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN lag(view_start) OVER w IS NULL
                     OR view_start >= lag(view_start) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_new
    FROM v WINDOW w AS (PARTITION BY applicant_id ORDER BY view_start)
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY applicant_id ORDER BY view_start
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
)
SELECT applicant_id, min(view_start) AS session_start, max(view_start) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS views, count(DISTINCT job_id) AS postings
FROM numbered GROUP BY applicant_id, sid
