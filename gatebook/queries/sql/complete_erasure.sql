WITH accounts AS (
    SELECT user_id, lower(trim(email, ' ')) AS email_key,
           EXISTS (FROM deletion_requests r WHERE r.user_id = u.user_id) AND user_id NOT IN (
               SELECT user_id FROM login_logs WHERE attempted_at >= TIMESTAMP '2023-11-02 00:00:00') AS goes
    FROM users u
), erased AS (
    SELECT user_id, if(bool_and(goes) OVER (PARTITION BY email_key), email_key, NULL) AS own_key
    FROM accounts QUALIFY goes
), named AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM (
        SELECT 'users' AS table_name, user_id, email FROM users
        UNION ALL SELECT 'login_logs', user_id, email FROM login_logs
        UNION ALL SELECT 'signups', NULL, email FROM signups
        UNION ALL SELECT 'user_imports', user_id, email FROM user_imports
        UNION ALL SELECT 'login_attempts', NULL, email FROM login_attempts
        UNION ALL SELECT 'login_feed', user_id, email FROM login_feed
        UNION ALL SELECT 'profile_changes', user_id, NULL FROM profile_changes
        UNION ALL SELECT 'token_submissions', user_id, NULL FROM token_submissions
        UNION ALL SELECT 'log_export_lines',
                         TRY_CAST(regexp_extract(fields[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT), fields[4]
                  FROM (SELECT string_split(line_text, chr(9)) AS fields FROM log_export_lines))
), removed AS (
    SELECT table_name, row_no, e.user_id FROM named n JOIN erased e ON n.user_id = e.user_id
    UNION
    SELECT table_name, row_no, e.user_id FROM named n JOIN erased e ON lower(trim(n.email, ' ')) = e.own_key
), remaining AS (
    SELECT table_name, count(*) FILTER (row_no NOT IN (SELECT row_no FROM removed)) AS remaining_rows
    FROM named GROUP BY table_name
)
SELECT table_name, user_id, count(*) AS erased_rows, remaining_rows
FROM removed JOIN remaining USING (table_name)
GROUP BY ALL
