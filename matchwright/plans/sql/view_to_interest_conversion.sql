-- Per normalized posting title: distinct viewers, viewers whose matching
-- interest was created after their first view of such a posting, and the share.
WITH titles AS (
    SELECT DISTINCT job_id, lower(regexp_replace(title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS title_norm
    FROM jobs WHERE title IS NOT NULL
),
first_views AS (
    SELECT v.applicant_id, t.title_norm, min(v.view_start) AS first_view
    FROM job_views v JOIN titles t ON t.job_id = v.job_id
    WHERE v.view_start IS NOT NULL
    GROUP BY v.applicant_id, t.title_norm
),
stated AS (
    SELECT applicant_id, lower(regexp_replace(position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS title_norm,
           created_at
    FROM interests WHERE position_of_interest IS NOT NULL AND created_at IS NOT NULL
),
converted AS (
    SELECT f.title_norm, count(DISTINCT f.applicant_id) AS converted
    FROM first_views f JOIN stated s ON s.applicant_id = f.applicant_id AND s.title_norm = f.title_norm
    WHERE s.created_at > f.first_view
    GROUP BY f.title_norm
),
viewers AS (SELECT title_norm, count(*) AS viewers FROM first_views GROUP BY title_norm)
SELECT v.title_norm, v.viewers, coalesce(c.converted, 0) AS converted,
       coalesce(c.converted, 0) / v.viewers AS conversion_rate
FROM viewers v LEFT JOIN converted c USING (title_norm)
