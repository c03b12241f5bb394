WITH instants AS (
    SELECT * FROM profile_changes SEMI JOIN users USING (user_id)
    WHERE changed_at IS NOT NULL
      AND coalesce(length(value), 0) <= CASE field
          WHEN 'phone_number' THEN 20 WHEN 'address' THEN 255 WHEN 'postal_code' THEN 10
          WHEN 'city' THEN 50 WHEN 'country' THEN 60 END
    QUALIFY row_number() OVER (PARTITION BY user_id, field, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM instants
    WINDOW history AS (PARTITION BY user_id, field ORDER BY changed_at)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history
)
SELECT user_id, field, row_number() OVER history AS version, value,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_until
FROM versions
WINDOW history AS (PARTITION BY user_id, field ORDER BY changed_at)
