SELECT user_id, 'shared_salt' AS finding FROM users QUALIFY count(*) OVER (PARTITION BY salt) > 1
UNION ALL
SELECT user_id, 'shared_hash' FROM users QUALIFY count(*) OVER (PARTITION BY password_hash) > 1
UNION ALL
SELECT user_id, 'unexpected_hash_length' FROM users WHERE length(password_hash) <> 128
