-- uses: page_reads
SELECT visit_date, country, city, latitude, longitude, story_id,
    count(DISTINCT full_visitor_id) AS uvs,
    row_number() OVER (
        PARTITION BY visit_date, country, city, latitude, longitude
        ORDER BY count(DISTINCT full_visitor_id) DESC, story_id
    ) AS daily_rank
FROM page_reads
GROUP BY visit_date, country, city, latitude, longitude, story_id
