WITH words AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents)
), trigrams AS (
    SELECT *, lag(c, 2) OVER own AS a, lag(c) OVER own AS b
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
           count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS ones,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS twos,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS threes
    FROM trigrams
), scored AS (
    SELECT doc_id, sign(ones) + sign(twos) + sign(threes) AS matched,
           CASE matched WHEN 3 THEN threes / lag(twos) OVER own WHEN 2 THEN twos / lag(ones) OVER own
                        ELSE (ones + 1) / (total + 1) END * pow(0.4, least(place, 3) - greatest(matched, 1)) AS score
    FROM elsewhere WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
       pow(10, -avg(log10(score))) AS perplexity,
       count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigram,
       count(*) FILTER (matched = 2) AS n_bigram, count(*) FILTER (matched = 3) AS n_trigram
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
