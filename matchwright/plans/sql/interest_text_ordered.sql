-- Per applicant: distinct non-missing interests in first-seen file order, joined
-- by one space ('' when none).  Reads interests_ordered (with file_row_number).
WITH i AS (
    SELECT CAST(applicant_id AS VARCHAR) AS applicant_id, position_of_interest AS v, file_row_number AS r
    FROM interests_ordered
),
firsts AS (SELECT applicant_id, v, min(r) AS r FROM i WHERE NOT (v IS NULL OR v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null')) GROUP BY applicant_id, v),
ids AS (SELECT DISTINCT applicant_id FROM i)
SELECT ids.applicant_id, coalesce(string_agg(firsts.v, ' ' ORDER BY firsts.r), '') AS position_of_interest
FROM ids LEFT JOIN firsts USING (applicant_id)
GROUP BY ids.applicant_id
