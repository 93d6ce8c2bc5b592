-- Interests and posting titles by the share of words that they have in common, counted for all that share a word.
WITH wanted AS (
    SELECT lower(regexp_replace(position_of_interest, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS interest,
           count(DISTINCT applicant_id) AS applicants
    FROM interests WHERE position_of_interest IS NOT NULL GROUP BY 1
),
titles AS (
    SELECT lower(regexp_replace(title, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS title,
           count(DISTINCT job_id) AS postings
    FROM jobs WHERE title IS NOT NULL GROUP BY 1
),
a AS (SELECT *, list_distinct(regexp_extract_all(interest, '[\p{L}\p{M}\p{N}]+')) AS words FROM wanted),
b AS (SELECT *, list_distinct(regexp_extract_all(title, '[\p{L}\p{M}\p{N}]+')) AS words FROM titles),
common AS (
    SELECT interest, title, count(*) AS n
    FROM (SELECT interest, unnest(words) AS word FROM a) JOIN (SELECT title, unnest(words) AS word FROM b) USING (word)
    GROUP BY interest, title
)
SELECT interest, title, CAST(n AS DOUBLE) / (len(a.words) + len(b.words) - n) AS similarity, applicants, postings
FROM common JOIN a USING (interest) JOIN b USING (title)
WHERE CAST(n AS DOUBLE) / (len(a.words) + len(b.words) - n) >= CAST(0.6 AS DOUBLE)
