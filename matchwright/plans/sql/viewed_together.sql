-- Per posting the ten others with the largest share of common viewers.
WITH seen AS (SELECT DISTINCT applicant_id, job_id FROM job_views),
n AS (SELECT job_id, count(*) AS viewers FROM seen GROUP BY job_id),
common AS (
    SELECT a.job_id, b.job_id AS other_job_id, count(*) AS common_viewers
    FROM seen a JOIN seen b ON a.applicant_id = b.applicant_id AND a.job_id <> b.job_id
    GROUP BY a.job_id, b.job_id
),
scored AS (
    SELECT c.*, common_viewers / (x.viewers + y.viewers - common_viewers) AS similarity
    FROM common c JOIN n x ON x.job_id = c.job_id JOIN n y ON y.job_id = c.other_job_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY similarity DESC, common_viewers DESC, other_job_id) AS rank FROM scored
)
SELECT job_id, other_job_id, common_viewers, similarity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
