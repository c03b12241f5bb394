SELECT row_ref, 'unique' AS rule, 'email' AS column_name
FROM signups
WHERE email IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY lower(trim(email, ' '))) > 1
     OR lower(trim(email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM users)
