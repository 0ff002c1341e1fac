-- uses: known_area_reads
SELECT visit_date, country, city, story_id, functional_area,
    count(DISTINCT full_visitor_id) AS uvs_by_fa
FROM known_area_reads
GROUP BY ALL
