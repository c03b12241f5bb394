WITH entries AS (
    SELECT log_id, user_id, ip_address, attempted_at FROM login_logs WHERE is_success
    QUALIFY row_number() OVER (PARTITION BY user_id, ip_address ORDER BY attempted_at, log_id) = 1
), counted AS (
    SELECT *,
           (SELECT count(*) FROM login_logs f
            WHERE f.user_id = e.user_id AND NOT f.is_success
              AND f.attempted_at >= e.attempted_at - INTERVAL 1 HOUR AND f.attempted_at < e.attempted_at)
                  AS failures_before,
           (SELECT count(DISTINCT change_id) FROM profile_changes c
            WHERE c.user_id = e.user_id
              AND c.changed_at BETWEEN e.attempted_at AND e.attempted_at + INTERVAL 1 HOUR) AS changes_after
    FROM entries e
)
SELECT * FROM counted WHERE failures_before >= 3
