WITH replies AS (
    SELECT user_id, ip_address, disowned
    FROM login_reviews JOIN login_logs USING (log_id)
    WHERE is_success AND disowned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
), suspects AS (
    SELECT ip_address, count(DISTINCT user_id) FILTER (disowned) AS disowning_accounts,
           count(DISTINCT user_id) - disowning_accounts AS confirming_accounts
    FROM replies
    GROUP BY ip_address
    HAVING disowning_accounts > confirming_accounts
)
SELECT user_id, ip_address, count(*) AS successes, min(attempted_at) AS first_success,
       max(attempted_at) AS last_success, disowning_accounts, confirming_accounts
FROM login_logs JOIN suspects USING (ip_address) ANTI JOIN replies USING (user_id, ip_address)
WHERE is_success
GROUP BY ALL
