SELECT row_ref, 'domain' AS rule, 'role' AS column_name FROM user_imports WHERE role NOT IN ('A', 'C')
