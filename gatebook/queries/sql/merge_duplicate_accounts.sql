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
), members AS (
    SELECT *, coalesce((SELECT min(other) FROM reached r WHERE r.user_id = users.user_id), user_id) AS survivor_id
    FROM users
), phones AS (
    SELECT DISTINCT ON (survivor_id) survivor_id, phone_number FROM members
    ORDER BY phone_number IS NULL, updated_at DESC NULLS LAST, user_id DESC
), homes AS (
    SELECT DISTINCT ON (survivor_id) survivor_id, address, postal_code, city, country FROM members
    WHERE address IS NOT NULL OR user_id = survivor_id
    ORDER BY address IS NULL, updated_at DESC NULLS LAST, user_id DESC
), activity AS (
    SELECT survivor_id, count(DISTINCT user_id) AS accounts, count(log_id) AS attempts,
           max(attempted_at) FILTER (is_success) AS last_success_at
    FROM members LEFT JOIN login_logs USING (user_id) GROUP BY survivor_id
)
SELECT * EXCLUDE (survivor_id)
FROM (SELECT user_id, email, user_id AS survivor_id FROM users)
JOIN phones USING (survivor_id) JOIN homes USING (survivor_id) JOIN activity USING (survivor_id)
