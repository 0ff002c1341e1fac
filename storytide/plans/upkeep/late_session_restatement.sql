-- uses: story_rank_by_location
WITH punctual AS (
    SELECT visit_date, story_id, [country, city, latitude, longitude] AS place,
        count(DISTINCT full_visitor_id) AS old_uvs
    FROM page_reads
    WHERE exported_at <= visit_day + INTERVAL 33 HOUR
    GROUP BY ALL
), earlier AS (
    SELECT *, row_number() OVER (
        PARTITION BY visit_date, place ORDER BY old_uvs DESC, story_id
    ) AS old_rank
    FROM punctual
)
SELECT r.visit_date, country, city, latitude, longitude, r.story_id,
    if(old_uvs IS NULL, 'insert', 'update') AS change_type, old_uvs, uvs, old_rank, daily_rank
FROM story_rank_by_location AS r
LEFT JOIN earlier ON r.visit_date = earlier.visit_date AND r.story_id = earlier.story_id
    AND [country, city, latitude, longitude] IS NOT DISTINCT FROM place
WHERE old_uvs IS DISTINCT FROM uvs OR old_rank IS DISTINCT FROM daily_rank
