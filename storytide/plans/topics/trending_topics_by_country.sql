-- uses: known_area_reads, story_keywords
WITH counts AS (
    SELECT functional_area, token,
        count(DISTINCT full_visitor_id) FILTER (country = 'Germany') AS germany_readers,
        count(DISTINCT full_visitor_id) FILTER (country = 'Japan') AS japan_readers
    FROM known_area_reads JOIN story_keywords USING (story_id)
    WHERE country IN ('Germany', 'Japan') AND functional_area IN ('Finance', 'Accounting')
    GROUP BY ALL
)
SELECT *,
    CASE WHEN germany_readers > 0
        THEN rank() OVER (PARTITION BY functional_area ORDER BY germany_readers DESC)
    END AS germany_rank,
    CASE WHEN japan_readers > 0
        THEN rank() OVER (PARTITION BY functional_area ORDER BY japan_readers DESC)
    END AS japan_rank
FROM counts
