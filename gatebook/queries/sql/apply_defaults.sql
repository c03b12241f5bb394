WITH filled AS (
    SELECT row_ref,
           coalesce(role, CASE WHEN 'role' IN omitted THEN 'C' END) AS role,
           coalesce(is_verified, CASE WHEN 'is_verified' IN omitted THEN '0' END) AS is_verified,
           coalesce(is_active, CASE WHEN 'is_active' IN omitted THEN '0' END) AS is_active,
           coalesce(is_locked_out, CASE WHEN 'is_locked_out' IN omitted THEN '0' END) AS is_locked_out
    FROM signups
)
SELECT row_ref, role,
       CASE WHEN lower(trim(is_verified, ' ')) IN ('0', '1', 'false', 'true')
            THEN trim(is_verified, ' ')::BOOLEAN END AS is_verified,
       CASE WHEN lower(trim(is_active, ' ')) IN ('0', '1', 'false', 'true')
            THEN trim(is_active, ' ')::BOOLEAN END AS is_active,
       CASE WHEN lower(trim(is_locked_out, ' ')) IN ('0', '1', 'false', 'true')
            THEN trim(is_locked_out, ' ')::BOOLEAN END AS is_locked_out
FROM filled
