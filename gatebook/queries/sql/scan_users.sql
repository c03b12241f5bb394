SELECT * EXCLUDE (password_hash, salt) FROM users
