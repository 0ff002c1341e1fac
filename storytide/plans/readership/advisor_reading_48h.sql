-- uses: recent_advisor_reads, story_current_version
WITH counts AS (
    SELECT city, story_id, count(DISTINCT full_visitor_id) AS readers
    FROM recent_advisor_reads GROUP BY ALL
)
SELECT city, story_id, headline, primary_site, readers,
    row_number() OVER (PARTITION BY city ORDER BY readers DESC, story_id) AS city_rank
FROM counts LEFT JOIN story_current_version USING (story_id)
