WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
grams AS (
    SELECT *, lag(word) OVER text || ' ' || word AS two, lag(word, 2) OVER text || ' ' || two AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS c1,
           count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
           count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams),
histories AS (
    SELECT *, lag(c1) OVER text AS h2, lag(c2) OVER text AS h3 FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
scored AS (
    SELECT doc_id, if(c1 > 0, c1, 0.4) / c0 AS s1,
           if(place < 1, s1, if(c2 > 0, c2 / h2, 0.4 * s1)) AS s2,
           if(place < 2, s2, if(c3 > 0, c3 / h3, 0.4 * s2)) AS s3
    FROM histories),
sums AS (SELECT doc_id, sum(log10(s3)) AS total FROM scored GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(total, 0) AS log10_score, pow(10, -total / len(words)) AS perplexity
FROM texts LEFT JOIN sums USING (doc_id)
