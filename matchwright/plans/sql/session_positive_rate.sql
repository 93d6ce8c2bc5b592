-- Per session length in minutes: sessions, and those with a viewed posting whose
-- title equals one of the applicant's stated interests.
WITH v AS (SELECT applicant_id, job_id, view_start FROM job_views WHERE view_start IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN view_start < lag(view_start) OVER (PARTITION BY applicant_id ORDER BY view_start) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS is_new
    FROM v
),
numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY applicant_id ORDER BY view_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
),
wanted AS (
    SELECT DISTINCT i.applicant_id, j.job_id
    FROM interests i JOIN jobs j
      ON lower(regexp_replace(i.position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
       = lower(regexp_replace(j.title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
),
sessions AS (
    SELECT n.applicant_id, n.sid, date_diff('microsecond', min(view_start), max(view_start)) // 60000000 AS length_minutes,
           count(w.job_id) > 0 AS positive
    FROM numbered n LEFT JOIN wanted w ON w.applicant_id = n.applicant_id AND w.job_id = n.job_id
    GROUP BY n.applicant_id, n.sid
)
SELECT length_minutes, count(*) AS sessions, count(*) FILTER (WHERE positive) AS positive_sessions,
       count(*) FILTER (WHERE positive) / count(*) AS positive_share
FROM sessions GROUP BY length_minutes
