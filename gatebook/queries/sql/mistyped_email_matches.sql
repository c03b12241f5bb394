WITH accounts AS (
    SELECT user_id, lower(trim(email, ' ')) AS a FROM users
), typed AS (
    SELECT lower(trim(email, ' ')) AS t, count(*) AS attempts
    FROM login_attempts WHERE email IS NOT NULL AND t NOT IN (SELECT a FROM accounts) GROUP BY ALL
), candidates AS (
    -- One edit leaves either the first three code points alone, or everything after the first four.
    SELECT * FROM typed JOIN accounts ON left(t, 3) = left(a, 3)
    UNION SELECT * FROM typed JOIN accounts ON t[5:] = a[5:]
    UNION SELECT * FROM typed JOIN accounts ON t[5:] = a[4:]
    UNION SELECT * FROM typed JOIN accounts ON t[4:] = a[5:]
)
SELECT t AS typed_key, user_id, attempts
FROM candidates
WHERE abs(length(t) - length(a)) <= 1 AND list_bool_or([
    left(t, i) = left(a, i) AND (t[i + 2:] = a[i + 2:] OR t[i + 1:] = a[i + 2:] OR t[i + 2:] = a[i + 1:])
    FOR i IN range(length(t) + 1)])
