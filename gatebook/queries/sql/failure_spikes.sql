WITH hourly AS (
    SELECT date_trunc('hour', attempted_at) AS hour_start, count(*) FILTER (NOT is_success) AS failures
    FROM login_logs GROUP BY ALL
), baseline_hours AS (
    SELECT *, hour_start - to_hours(unnest(range(1, 169))) AS earlier
    FROM hourly
    WHERE failures > 0 AND hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 168 HOUR
)
SELECT b.hour_start, b.failures, avg(coalesce(h.failures, 0)) AS baseline_mean,
       stddev_pop(coalesce(h.failures, 0)) AS baseline_stddev,
       b.failures > baseline_mean + 4 * baseline_stddev AS is_spike
FROM baseline_hours b LEFT JOIN hourly h ON h.hour_start = b.earlier
GROUP BY b.hour_start, b.failures
