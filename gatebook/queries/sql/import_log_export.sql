WITH split AS (
    SELECT row_ref, CASE WHEN len(string_split(line_text, chr(9))) = 6 THEN string_split(line_text, chr(9)) END AS f
    FROM log_export_lines
), typed AS (
    SELECT row_ref, f,
           CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS log_id,
           CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
           nullif(f[3], '') AS ip_address,
           nullif(f[4], '') AS email,
           CASE WHEN regexp_full_match(trim(f[5], ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND trim(f[5], ' ') >= '0001'
                THEN try_cast(trim(f[5], ' ') AS TIMESTAMP) END AS attempted_at,
           CASE WHEN lower(trim(f[6], ' ')) IN ('0', '1', 'false', 'true')
                THEN trim(f[6], ' ')::BOOLEAN END AS is_success
    FROM split
), checked AS (
    SELECT *, if(f IS NULL, 'malformed', concat_ws(',',
        CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'foreign_key:user_id' END,
        CASE WHEN length(email) > 255 THEN 'length:email' END,
        CASE WHEN length(ip_address) > 45 THEN 'length:ip_address' END,
        CASE WHEN f[5] = '' THEN 'not_null:attempted_at' END,
        CASE WHEN f[4] = '' THEN 'not_null:email' END,
        CASE WHEN f[3] = '' THEN 'not_null:ip_address' END,
        CASE WHEN f[6] = '' THEN 'not_null:is_success' END,
        CASE WHEN f[1] = '' THEN 'not_null:log_id' END,
        CASE WHEN f[2] = '' THEN 'not_null:user_id' END,
        CASE WHEN f[5] <> '' AND attempted_at IS NULL THEN 'type:attempted_at' END,
        CASE WHEN f[6] <> '' AND is_success IS NULL THEN 'type:is_success' END,
        CASE WHEN f[1] <> '' AND log_id IS NULL THEN 'type:log_id' END,
        CASE WHEN f[2] <> '' AND user_id IS NULL THEN 'type:user_id' END)) AS broken
    FROM typed
)
SELECT * EXCLUDE (f, broken), CASE
    WHEN broken <> '' THEN broken
    WHEN log_id IN (SELECT log_id FROM login_logs)
      OR row_number() OVER (PARTITION BY log_id, broken ORDER BY row_ref) > 1 THEN 'primary_key:log_id'
    ELSE '' END AS reasons
FROM checked
