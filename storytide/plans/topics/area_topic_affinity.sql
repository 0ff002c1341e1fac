-- uses: known_area_reads, story_keywords
WITH triples AS (
    SELECT DISTINCT full_visitor_id AS visitor, functional_area, token
    FROM known_area_reads JOIN story_keywords USING (story_id)
), counts AS (
    SELECT DISTINCT functional_area, token,
        count(DISTINCT visitor) OVER (PARTITION BY functional_area, token) AS readers,
        count(DISTINCT visitor) OVER (PARTITION BY functional_area) AS area_readers,
        count(DISTINCT visitor) OVER (PARTITION BY token) AS topic_readers
    FROM triples
)
SELECT *, (readers / area_readers)
    / (topic_readers / (SELECT count(DISTINCT visitor) FROM triples)) AS lift
FROM counts
