-- uses: page_reads, story_current_version
WITH counts AS (
    SELECT visit_date, story_id, count(DISTINCT full_visitor_id) AS readers,
        count(DISTINCT country) AS countries
    FROM page_reads GROUP BY ALL
)
SELECT visit_date,
    (row_number() OVER (PARTITION BY visit_date ORDER BY readers DESC, story_id))::INT AS day_rank,
    story_id, headline, primary_site, published_at, readers, countries
FROM counts JOIN story_current_version USING (story_id)
WHERE story_type = 'article'
QUALIFY day_rank <= 10
