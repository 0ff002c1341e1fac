-- uses: page_reads
SELECT
    CASE grouping(visit_date, country, city)
        WHEN 7 THEN 'total' WHEN 3 THEN 'date' WHEN 5 THEN 'country' WHEN 1 THEN 'date_country'
        ELSE 'date_country_city'
    END AS grain,
    visit_date, country, city, count(DISTINCT full_visitor_id) AS readers,
    count(DISTINCT session_id) AS sessions, count(DISTINCT story_id) AS stories
FROM page_reads
GROUP BY GROUPING SETS (
    (), (visit_date), (country), (visit_date, country), (visit_date, country, city)
)
HAVING count(*) > 0
