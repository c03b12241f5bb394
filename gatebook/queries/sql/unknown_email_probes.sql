WITH tried AS (
    SELECT ip_address, lower(trim(email, ' ')) AS email_key,
           lower(trim(email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM users) AS known
    FROM login_attempts
    WHERE ip_address IS NOT NULL AND email IS NOT NULL
)
SELECT ip_address, count(*) AS attempts, count(*) FILTER (NOT known) AS unknown_attempts,
       count(DISTINCT email_key) FILTER (NOT known) AS unknown_emails,
       count(DISTINCT email_key) FILTER (known) AS known_emails
FROM tried
GROUP BY ALL
HAVING unknown_emails >= 5
