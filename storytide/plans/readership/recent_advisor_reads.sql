-- The reads of financial advisors in three financial centres on the last two days.
-- uses: known_area_reads, session_span
SELECT *
FROM known_area_reads
WHERE functional_area = 'Financial Advisor'
    AND city IN ('Hong Kong', 'London', 'New York')
    AND visit_day >= (SELECT last_day - 1 FROM session_span)
