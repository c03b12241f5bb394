WITH marked AS (SELECT *, is_active AND valid_to <= TIMESTAMP '2024-01-31 00:00:00' AS ended FROM users)
SELECT * EXCLUDE (ended) REPLACE (
    if(ended, false, is_active) AS is_active,
    if(ended, TIMESTAMP '2024-01-31 00:00:00', updated_at) AS updated_at)
FROM marked
