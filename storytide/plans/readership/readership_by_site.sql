-- uses: page_reads, story_current_version
WITH sited AS (
    SELECT visit_date, full_visitor_id, story_id, primary_site,
        count(DISTINCT [primary_site]) OVER (PARTITION BY visit_date, full_visitor_id) AS sites,
        count(DISTINCT full_visitor_id) OVER (PARTITION BY visit_date) AS day_readers
    FROM page_reads LEFT JOIN story_current_version USING (story_id)
)
SELECT visit_date, primary_site, count(DISTINCT story_id) AS stories,
    count(DISTINCT full_visitor_id) AS readers,
    count(DISTINCT full_visitor_id) FILTER (sites = 1) AS exclusive_readers,
    readers / day_readers AS reach
FROM sited
GROUP BY visit_date, primary_site, day_readers
