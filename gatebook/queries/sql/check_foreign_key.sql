SELECT row_ref, 'foreign_key' AS rule, 'user_id' AS column_name
FROM login_feed ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
