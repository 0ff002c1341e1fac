-- uses: leading_topics
SELECT a.country AS country_a, a.city AS city_a, b.country AS country_b, b.city AS city_b,
    count(*)::INT AS shared_topics, count(*) / (a.listed + b.listed - count(*)) AS jaccard,
    string_agg(a.token, ', ' ORDER BY a.token) AS topics
FROM leading_topics AS a
JOIN leading_topics AS b ON a.token = b.token AND (a.country, a.city) < (b.country, b.city)
GROUP BY a.country, a.city, a.listed, b.country, b.city, b.listed
