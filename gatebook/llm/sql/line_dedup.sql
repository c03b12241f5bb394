WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER own AS last,
           [bare, lead(bare, 1) OVER own, lead(bare, 2) OVER own] AS content
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS removed FROM later
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
       count(*) AS n_lines, count(removed) AS n_removed
FROM lines LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
