WITH RECURSIVE links AS (
    SELECT ip_address, user_id FROM login_logs GROUP BY ALL HAVING NOT bool_or(is_success)
), spread AS (
    -- Each step passes the lowest id one link further, until a step changes nothing.
    SELECT ip_address, user_id, user_id AS label, true AS changed FROM links
    UNION ALL
    SELECT ip_address, user_id, min(nearby) OVER (PARTITION BY user_id) AS lowest, lowest < label
    FROM (SELECT *, min(label) OVER (PARTITION BY ip_address) AS nearby FROM spread QUALIFY bool_or(changed) OVER ())
), labelled AS (
    SELECT ip_address, user_id, min(label) AS campaign_id FROM spread GROUP BY ALL
)
SELECT DISTINCT ip_address, campaign_id,
       count(DISTINCT ip_address) OVER campaign AS campaign_ips, count(DISTINCT user_id) OVER campaign AS campaign_users
FROM labelled
WINDOW campaign AS (PARTITION BY campaign_id)
