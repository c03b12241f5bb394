SELECT 'user_imports' AS table_name, row_ref, 'primary_key' AS rule, 'user_id' AS column_name
FROM user_imports QUALIFY user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1
UNION ALL
SELECT 'login_feed', row_ref, 'primary_key', 'log_id'
FROM login_feed QUALIFY log_id IS NULL OR count(*) OVER (PARTITION BY log_id) > 1
