-- View rows earlier than (latest view start among rows before them in file
-- order) minus one hour.  Reads job_views_ordered (with file_row_number).
WITH w AS (
    SELECT *, max(view_start) OVER (ORDER BY file_row_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS watermark
    FROM job_views_ordered
)
SELECT applicant_id, job_id, view_start, view_end, watermark,
       CAST(floor(date_diff('microsecond', view_start, watermark) / 1000000.0) AS BIGINT) AS late_by_seconds,
       file_row_number AS arrival_order
FROM w
WHERE view_start IS NOT NULL AND view_start < watermark
