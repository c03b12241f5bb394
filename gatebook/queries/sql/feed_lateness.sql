WITH lags AS (
    SELECT received_at::DATE AS received_date,
           greatest(0, epoch_us(max(attempted_at) OVER earlier) - epoch_us(attempted_at)) AS lag
    FROM login_feed
    WINDOW earlier AS (ORDER BY received_at, row_ref ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT received_date, count(*) AS deliveries,
       count(*) FILTER (lag > 600_000_000) AS late_10m,
       count(*) FILTER (lag > 3_600_000_000) AS late_1h,
       count(*) FILTER (lag > 86_400_000_000) AS late_1d,
       max(lag) // 1_000_000 AS max_lag_seconds
FROM lags
GROUP BY ALL
