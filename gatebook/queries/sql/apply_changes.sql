WITH applying AS (
    SELECT c.* FROM profile_changes c JOIN users u USING (user_id)
    WHERE c.changed_at > coalesce(u.updated_at, '-infinity')
      AND coalesce(length(value), 0) <= CASE field
          WHEN 'phone_number' THEN 20 WHEN 'address' THEN 255 WHEN 'postal_code' THEN 10
          WHEN 'city' THEN 50 WHEN 'country' THEN 60 END
    QUALIFY row_number() OVER (PARTITION BY user_id, field ORDER BY changed_at DESC, change_id DESC) = 1
), edits AS (
    SELECT user_id, max(changed_at) AS changed_at, map_from_entries(list((field, value))) AS edit
    FROM applying GROUP BY user_id
)
SELECT u.* REPLACE (
    if(map_contains(edit, 'phone_number'), edit['phone_number'], phone_number) AS phone_number,
    if(map_contains(edit, 'address'), edit['address'], address) AS address,
    if(map_contains(edit, 'postal_code'), edit['postal_code'], postal_code) AS postal_code,
    if(map_contains(edit, 'city'), edit['city'], city) AS city,
    if(map_contains(edit, 'country'), edit['country'], country) AS country,
    coalesce(changed_at, updated_at) AS updated_at)
FROM users u LEFT JOIN edits e ON e.user_id = u.user_id
