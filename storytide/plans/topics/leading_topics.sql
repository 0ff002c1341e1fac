-- Each city's twenty most read topics, and how many it has.
-- uses: topic_reads
SELECT *, count(*) OVER (PARTITION BY country, city) AS listed
FROM (
    SELECT country, city, token
    FROM topic_reads
    WHERE country IS NOT NULL AND city IS NOT NULL
    GROUP BY country, city, token
    QUALIFY row_number() OVER (
        PARTITION BY country, city ORDER BY count(DISTINCT full_visitor_id) DESC, token
    ) <= 20
)
