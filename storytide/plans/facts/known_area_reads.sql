-- Every read once per known area of its visitor that day.
-- uses: page_reads, visitor_functional_area
SELECT page_reads.*, functional_area
FROM page_reads JOIN visitor_functional_area USING (full_visitor_id, visit_date)
WHERE functional_area <> 'n/a'
