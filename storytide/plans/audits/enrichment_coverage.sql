-- uses: page_reads, visitor_functional_area, story_current_version
SELECT visit_date, country, count(DISTINCT full_visitor_id) AS readers,
    count(DISTINCT full_visitor_id) FILTER (account_id IS NOT NULL) AS signed_in_readers,
    count(DISTINCT full_visitor_id) FILTER (functional_area <> 'n/a') AS known_area_readers,
    count(DISTINCT story_id) AS stories,
    count(DISTINCT story_id) FILTER (versions IS NULL) AS unknown_stories,
    known_area_readers / readers AS area_coverage
FROM page_reads
LEFT JOIN visitor_functional_area USING (full_visitor_id, visit_date)
LEFT JOIN story_current_version USING (story_id)
GROUP BY visit_date, country
