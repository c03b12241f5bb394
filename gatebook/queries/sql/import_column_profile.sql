WITH counted AS (
    SELECT column_name, text, count(*) AS n
    FROM user_imports UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        email, password_hash, salt, first_name, last_name, role, phone_number, address, postal_code, city, country,
        verification_token))
    GROUP BY ALL
), names AS (
    SELECT unnest(['email', 'password_hash', 'salt', 'first_name', 'last_name', 'role', 'phone_number', 'address',
                   'postal_code', 'city', 'country', 'verification_token']) AS column_name
)
SELECT column_name,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(text) AS distinct_values,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_rows,
       coalesce(max(length(text)), 0)::INT AS max_length
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
