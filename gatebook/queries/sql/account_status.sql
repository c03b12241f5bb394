SELECT user_id,
       CASE WHEN is_locked_out THEN 'locked'
            WHEN valid_to <= TIMESTAMP '2024-01-31 00:00:00' THEN 'expired'
            WHEN is_verified IS NOT TRUE THEN 'unverified'
            WHEN is_active IS NOT TRUE THEN 'inactive'
            ELSE 'active' END AS status,
       (valid_to::DATE - DATE '2024-01-31')::INT AS days_left
FROM users
