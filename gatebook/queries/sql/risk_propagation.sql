WITH RECURSIVE accounts AS (
    SELECT user_id, (is_locked_out IS TRUE)::DOUBLE AS base FROM users
), spread AS (
    SELECT DISTINCT 0 AS step, user_id, ip_address, base, base AS risk FROM login_logs JOIN accounts USING (user_id)
    UNION ALL
    SELECT step + 1, user_id, ip_address, base, 0.15 * base + 0.85 * avg(address_risk) OVER (PARTITION BY user_id)
    FROM (SELECT *, avg(risk) OVER (PARTITION BY ip_address) AS address_risk FROM spread WHERE step < 10)
)
SELECT a.user_id, coalesce(max(s.risk), a.base) AS risk
FROM accounts a LEFT JOIN spread s ON s.user_id = a.user_id AND s.step = 10
GROUP BY a.user_id, a.base
