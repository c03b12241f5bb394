WITH matched AS (
    SELECT *, (SELECT min(user_id) FROM users u WHERE lower(trim(u.email, ' ')) = lower(trim(a.email, ' '))) AS user_id
    FROM login_attempts a
)
SELECT *, if(user_id IS NULL, 'unresolved', 'resolved') AS outcome FROM matched
