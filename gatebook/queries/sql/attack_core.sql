WITH RECURSIVE links AS (
    SELECT ip_address, user_id FROM login_logs GROUP BY ALL HAVING NOT bool_or(is_success)
), peeled AS (
    SELECT 0 AS step, ip_address, user_id,
           count(*) OVER (PARTITION BY ip_address) AS ip_links, count(*) OVER (PARTITION BY user_id) AS user_links
    FROM links
    UNION ALL
    SELECT step + 1, ip_address, user_id, count(*) OVER (PARTITION BY ip_address), count(*) OVER (PARTITION BY user_id)
    FROM (FROM peeled QUALIFY min(least(ip_links, user_links)) OVER () < 3)
    WHERE least(ip_links, user_links) >= 3
)
SELECT * EXCLUDE (step) FROM peeled QUALIFY min(least(ip_links, user_links)) OVER (PARTITION BY step) >= 3
