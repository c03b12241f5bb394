SELECT date_trunc('month', created_at)::DATE AS cohort_month, role, count(*) AS users,
       count(*) FILTER (is_verified) AS verified,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_locked_out) AS locked,
       count(*) FILTER (valid_to <= TIMESTAMP '2024-01-31 00:00:00') AS expired
FROM users
GROUP BY ALL
