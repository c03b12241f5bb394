WITH valid AS (
    SELECT * EXCLUDE (received_at) FROM login_feed
    WHERE log_id IS NOT NULL AND attempted_at IS NOT NULL AND is_success IS NOT NULL
      AND length(ip_address) <= 45 AND length(email) <= 255 AND user_id IN (SELECT user_id FROM users)
), merged AS (
    SELECT *, 'stored' AS origin FROM login_logs
    UNION ALL
    SELECT * EXCLUDE (row_ref), 'inserted' FROM valid ANTI JOIN login_logs USING (log_id)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY row_ref) = 1
)
SELECT m.*, count(v.log_id) AS conflicts
FROM merged m LEFT JOIN valid v
  ON v.log_id = m.log_id
 AND (v.user_id <> m.user_id OR v.ip_address <> m.ip_address OR v.email <> m.email
      OR v.attempted_at <> m.attempted_at OR v.is_success <> m.is_success)
GROUP BY ALL
