WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS size
    FROM (SELECT DISTINCT ip_address, user_id FROM login_logs WHERE NOT is_success)
    QUALIFY size >= 5
)
SELECT a.ip_address AS ip_a, b.ip_address AS ip_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM targets a JOIN targets b ON a.user_id = b.user_id AND a.ip_address < b.ip_address
GROUP BY ip_a, ip_b, a.size, b.size
HAVING similarity >= 0.5
