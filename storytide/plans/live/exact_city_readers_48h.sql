-- The true distinct readers by city and section, in 48-hour windows from every midnight.
-- uses: page_reads, story_current_version
WITH windowed AS (
    SELECT *, (visit_start::DATE - unnest([0, 1]))::TIMESTAMP AS window_start FROM page_reads
)
SELECT window_start, window_start + INTERVAL 48 HOUR AS window_end, country, city, primary_site,
    count(DISTINCT full_visitor_id) AS readers, max(visit_start) AS last_visit
FROM windowed LEFT JOIN story_current_version USING (story_id)
GROUP BY window_start, country, city, primary_site
