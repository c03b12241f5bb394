WITH RECURSIVE people AS (
    SELECT user_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
           nullif(lower(trim(COLUMNS('^(first_name|last_name|address|postal_code)$'), ' ')), '') AS '\1'
    FROM users
), links AS (
    SELECT a.user_id, b.user_id AS other
    FROM people a JOIN people b USING (first_name, last_name)
    WHERE a.user_id <> b.user_id
      AND (a.phone = b.phone AND length(a.phone) >= 7 OR a.address = b.address AND a.postal_code = b.postal_code)
), reached AS (
    SELECT user_id, other FROM links
    UNION
    SELECT r.user_id, l.other FROM reached r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
