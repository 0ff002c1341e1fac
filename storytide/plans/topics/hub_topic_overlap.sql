-- uses: leading_topics
SELECT a.country, a.city, hub.country AS hub_country, hub.city AS hub_city,
    count(*)::INT AS shared_topics, count(*) / (a.listed + hub.listed - count(*)) AS jaccard,
    string_agg(a.token, ', ' ORDER BY a.token) AS topics
FROM leading_topics AS a
JOIN leading_topics AS hub ON a.token = hub.token AND (a.country, a.city) <> (hub.country, hub.city)
WHERE (hub.country, hub.city) IN (
    ('Hong Kong', 'Hong Kong'), ('United Kingdom', 'London'), ('United States', 'New York')
)
GROUP BY a.country, a.city, a.listed, hub.country, hub.city, hub.listed
