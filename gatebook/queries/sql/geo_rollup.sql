SELECT country, city,
       CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       count(*) AS users, count(*) FILTER (is_verified) AS verified, count(*) FILTER (is_active) AS active
FROM users
GROUP BY ROLLUP (country, city)
