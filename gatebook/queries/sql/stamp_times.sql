WITH filled AS (
    SELECT row_ref,
           coalesce(created_at, CASE WHEN 'created_at' IN omitted THEN '2024-01-31 00:00:00' END) AS created_at,
           coalesce(updated_at, CASE WHEN 'updated_at' IN omitted THEN '2024-01-31 00:00:00' END) AS updated_at
    FROM signups
)
SELECT row_ref,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND trim(created_at, ' ') >= '0001'
            THEN try_cast(trim(created_at, ' ') AS TIMESTAMP) END AS created_at,
       CASE WHEN regexp_full_match(trim(updated_at, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
             AND trim(updated_at, ' ') >= '0001'
            THEN try_cast(trim(updated_at, ' ') AS TIMESTAMP) END AS updated_at
FROM filled
