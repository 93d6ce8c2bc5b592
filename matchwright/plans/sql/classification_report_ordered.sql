-- Precision, recall, F1 and support of fixed-coefficient predictions against
-- membership of the pair in the positive pairs; undefined ratios are 0.
WITH mp AS (
-- Fixed-coefficient logistic probability for each candidate row and jobs row
-- whose applicant and posting both have a vector.  Features: cosine of the
-- stored vectors, city-in-posting-text flag, summed tenure years and days since
-- the latest end (defaults 0 and 9999 without experience).
WITH jv AS (
    SELECT regexp_replace(job_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM job_vectors_ordered GROUP BY 1
),
av AS (
    SELECT regexp_replace(applicant_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS id,
           arg_max(CAST(list_value(*COLUMNS('^dim_[0-9]+$')) AS DOUBLE[]), file_row_number) AS v
    FROM applicant_vectors_ordered GROUP BY 1
),
parsed AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, city, file_row_number AS r,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(start_date AS TIMESTAMP) END AS start_ts,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(end_date AS TIMESTAMP) END, TIMESTAMP '2025-01-01 00:00:00') AS end_ts
    FROM experience_ordered
),
d AS (SELECT *, floor(date_diff('microsecond', start_ts, end_ts) / 86400000000.0) AS raw_days FROM parsed),
prof AS (
    SELECT applicant_id,
           coalesce(sum(CASE WHEN raw_days < 0 THEN 0 ELSE raw_days END), 0) / 365.25 AS years,
           arg_max(city, r) FILTER (WHERE NOT (city IS NULL OR city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null'))) AS last_city,
           floor(date_diff('microsecond', max(end_ts), TIMESTAMP '2025-01-01 00:00:00') / 86400000000.0) AS recency
    FROM d GROUP BY applicant_id
),
post AS (
    SELECT CAST(job_id AS VARCHAR) AS job_id,
           regexp_replace(concat_ws(' ', CASE WHEN (title IS NULL OR title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE title END, CASE WHEN (position IS NULL OR position IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE position END, CASE WHEN (industry IS NULL OR industry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE industry END, CASE WHEN (job_description IS NULL OR job_description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE job_description END, CASE WHEN (requirements IS NULL OR requirements IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE requirements END),
                          '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text
    FROM jobs
),
feats AS (
    SELECT CAST(p.applicant_id AS VARCHAR) AS applicant_id, CAST(p.job_id AS VARCHAR) AS job_id,
           CASE WHEN jv.v IS NULL OR av.v IS NULL OR list_dot_product(jv.v, jv.v) = 0 OR list_dot_product(av.v, av.v) = 0
            THEN 0.0
            ELSE list_dot_product(jv.v, av.v) / (sqrt(list_dot_product(jv.v, jv.v)) * sqrt(list_dot_product(av.v, av.v))) END AS sim,
           CASE WHEN (prof.last_city IS NULL OR prof.last_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN 0
                ELSE CAST(contains(lower(CASE WHEN (post.text IS NULL OR post.text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) THEN '' ELSE post.text END), lower(prof.last_city)) AS INTEGER) END AS loc,
           coalesce(prof.years, 0.0) AS years, coalesce(prof.recency, 9999) AS recency
    FROM candidate_pairs p
    LEFT JOIN post ON post.job_id = CAST(p.job_id AS VARCHAR)
    LEFT JOIN prof ON prof.applicant_id = CAST(p.applicant_id AS VARCHAR)
    JOIN jv ON jv.id = CAST(p.job_id AS VARCHAR)
    JOIN av ON av.id = CAST(p.applicant_id AS VARCHAR)
)
SELECT applicant_id, job_id,
       1.0 / (1.0 + exp(-(-2.0 + 5.0 * sim + 0.8 * loc + 0.03 * years - 0.0004 * recency))) AS match_probability
FROM feats
),
view_pairs AS (
    SELECT DISTINCT CAST(applicant_id AS VARCHAR) AS applicant_id, CAST(job_id AS VARCHAR) AS job_id
    FROM job_views WHERE applicant_id IS NOT NULL AND job_id IS NOT NULL
),
interest_pairs AS (
    SELECT DISTINCT CAST(i.applicant_id AS VARCHAR) AS applicant_id, CAST(j.job_id AS VARCHAR) AS job_id
    FROM interests i
    JOIN jobs j
      ON lower(regexp_replace(i.position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
       = lower(regexp_replace(j.title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'))
    WHERE i.position_of_interest IS NOT NULL AND j.title IS NOT NULL
      AND i.applicant_id IS NOT NULL AND j.job_id IS NOT NULL
),
gt AS (SELECT * FROM view_pairs UNION SELECT * FROM interest_pairs),
rows_ AS (
    SELECT CAST(mp.match_probability > 0.5 AS INTEGER) AS p,
           CASE WHEN gt.job_id IS NULL THEN 0 ELSE 1 END AS y
    FROM mp LEFT JOIN gt USING (applicant_id, job_id)
),
c AS (
    SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
    FROM rows_
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
              CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
              CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
              tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n
    FROM c
),
f AS (
    SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
              CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
    FROM m
)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg',
    CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
    CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
    CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
