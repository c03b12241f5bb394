SELECT DISTINCT change_id, user_id, changed_at, field
FROM profile_changes c
WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND NOT EXISTS (
    FROM login_logs l
    WHERE l.user_id = c.user_id AND l.is_success
      AND l.attempted_at BETWEEN c.changed_at - INTERVAL 30 MINUTE AND c.changed_at)
