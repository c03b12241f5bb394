WITH counted AS (
    SELECT user_id,
           count(*) FILTER (attempted_at < TIMESTAMP '2023-11-02 00:00:00') AS purged_rows,
           count(*) FILTER (attempted_at >= TIMESTAMP '2023-11-02 00:00:00') AS remaining_rows
    FROM users LEFT JOIN login_logs USING (user_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN NOT EXISTS (FROM deletion_requests r WHERE r.user_id = c.user_id) THEN 'kept'
               WHEN remaining_rows > 0 THEN 'blocked'
               ELSE 'deleted' END AS outcome
FROM counted c
