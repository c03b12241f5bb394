WITH spans AS (
    SELECT created_at::DATE AS opens, valid_to::DATE AS closes
    FROM users WHERE created_at IS NOT NULL AND (created_at > valid_to) IS NOT TRUE
), dates AS (
    SELECT opens AS calendar_date FROM spans UNION SELECT closes FROM spans WHERE closes IS NOT NULL
)
SELECT calendar_date,
       count(*) FILTER (opens = calendar_date) AS created,
       count(*) FILTER (closes = calendar_date) AS expired,
       count(*) FILTER (closes IS NULL OR closes > calendar_date) AS valid_at_close
FROM dates JOIN spans ON opens <= calendar_date
GROUP BY calendar_date
