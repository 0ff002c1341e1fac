-- uses: page_reads, story_sentiment
SELECT visit_date, country, count(*) AS story_reads, avg(sentiment) AS mean_sentiment,
    avg((sentiment > 0)::INT) AS positive_share, avg((sentiment < 0)::INT) AS negative_share
FROM (SELECT DISTINCT visit_date, country, full_visitor_id, story_id FROM page_reads)
JOIN story_sentiment USING (story_id)
GROUP BY ALL
