WITH policies AS (
    SELECT threshold, unnest([5, 15, 60, 1440]) AS window_minutes FROM (VALUES (3), (5), (10)) t(threshold)
), failures AS (
    SELECT user_id, attempted_at, unnest((SELECT list(policies) FROM policies), recursive := true)
    FROM login_logs WHERE NOT is_success
), fired AS (
    SELECT * FROM failures
    QUALIFY count(*) OVER (PARTITION BY threshold, window_minutes, user_id ORDER BY attempted_at
                           RANGE to_minutes(window_minutes) PRECEDING) >= threshold
), locked AS (
    SELECT threshold, window_minutes, user_id, count(*) AS fires, min(attempted_at) AS locked_at FROM fired GROUP BY ALL
), costed AS (
    SELECT *, (SELECT count(*) FROM login_logs l
               WHERE l.user_id = k.user_id AND l.is_success AND l.attempted_at > k.locked_at) AS refused
    FROM locked k
)
SELECT threshold, window_minutes, coalesce(sum(fires), 0)::BIGINT AS triggers, count(user_id) AS locked_users,
       coalesce(sum(refused), 0)::BIGINT AS later_successes
FROM policies LEFT JOIN costed USING (threshold, window_minutes)
GROUP BY ALL
