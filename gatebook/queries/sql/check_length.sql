WITH texts AS (
    SELECT 'user_imports' AS table_name, row_ref, column_name, text
    FROM user_imports UNPIVOT (text FOR column_name IN (
        email, password_hash, salt, first_name, last_name, role, phone_number, address, postal_code, city, country))
    UNION ALL
    SELECT 'login_feed', row_ref, column_name, text
    FROM login_feed UNPIVOT (text FOR column_name IN (ip_address, email))
), limits(column_name, longest) AS (
    VALUES ('email', 255), ('password_hash', 128), ('salt', 50), ('first_name', 50), ('last_name', 50), ('role', 1),
           ('phone_number', 20), ('address', 255), ('postal_code', 10), ('city', 50), ('country', 60),
           ('ip_address', 45)
)
SELECT table_name, row_ref, 'length' AS rule, column_name
FROM texts JOIN limits USING (column_name)
WHERE length(text) > longest
