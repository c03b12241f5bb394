WITH addresses AS (
    SELECT DISTINCT ip_address, string_split(ip_address, ':')[-1] AS tail,
           regexp_full_match(tail || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}') AS dotted
    FROM login_logs
), in_hex AS (
    -- A plain IPv4 address is written as its mapped IPv6 address, so that one rule serves both.
    SELECT ip_address, [try_cast(octet AS INT) FOR octet IN string_split(tail, '.')] AS o,
           CASE WHEN NOT dotted THEN lower(ip_address)
                ELSE if(ip_address = tail, '::ffff:', lower(left(ip_address, -length(tail))))
                     || printf('%x:%x', o[1] * 256 + o[2], o[3] * 256 + o[4]) END AS text
    FROM addresses
), halves AS (
    SELECT ip_address, [if(half = '', [], string_split(half, ':')) FOR half IN string_split(text, '::')] AS h
    FROM in_hex
), expanded AS (
    SELECT ip_address, CASE
        WHEN len(h) = 1 THEN h[1]
        WHEN len(h) = 2 AND len(h[1] || h[2]) < 8 THEN h[1] || ['0' FOR i IN range(8 - len(h[1] || h[2]))] || h[2]
        END AS parts
    FROM halves
), parsed AS (
    SELECT ip_address, [try_cast('0x' || part AS INT) FOR part IN parts] AS g
    FROM expanded
    WHERE len(parts) = 8 AND list_bool_and([regexp_full_match(part, '[0-9a-f]{1,4}') FOR part IN parts])
)
SELECT CASE WHEN g IS NULL THEN 'invalid'
            WHEN g[1:6] = [0, 0, 0, 0, 0, 65535] THEN printf('%d.%d.%d.0/24', g[7] // 256, g[7] % 256, g[8] // 256)
            ELSE printf('%x:%x:%x:%x::/64', g[1], g[2], g[3], g[4]) END AS network,
       count(*) AS attempts, count(*) FILTER (NOT is_success) AS failures,
       count(DISTINCT ip_address) AS distinct_ips, count(DISTINCT user_id) FILTER (NOT is_success) AS failed_users
FROM login_logs LEFT JOIN parsed USING (ip_address)
GROUP BY network
