SELECT user_id, field, value, changed_at, change_id
FROM profile_changes SEMI JOIN users USING (user_id)
WHERE changed_at IS NOT NULL
  AND coalesce(length(value), 0) <= CASE field
      WHEN 'phone_number' THEN 20 WHEN 'address' THEN 255 WHEN 'postal_code' THEN 10
      WHEN 'city' THEN 50 WHEN 'country' THEN 60 END
QUALIFY row_number() OVER (PARTITION BY user_id, field ORDER BY changed_at DESC, change_id DESC) = 1
