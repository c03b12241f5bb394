WITH opinions AS (
    SELECT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b,
           same_person, reviewed_at, review_id
    FROM person_reviews r
    WHERE same_person IS NOT NULL AND r.user_a <> r.user_b
      AND r.user_a IN (SELECT user_id FROM users) AND r.user_b IN (SELECT user_id FROM users)
)
SELECT user_a, user_b,
       first(same_person ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS same_person,
       count(*) AS answers, count(DISTINCT same_person) > 1 AS disputed
FROM opinions
GROUP BY user_a, user_b
