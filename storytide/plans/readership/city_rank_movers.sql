-- uses: fact_history_repair
WITH points AS (
    SELECT date_key, country, city, story_id, max(uvs) AS uvs
    FROM fact_history_repair
    GROUP BY date_key, country, city, story_id, latitude, longitude
), ranked AS (
    SELECT date_key, country, city, story_id, sum(uvs)::BIGINT AS visitors,
        row_number() OVER (
            PARTITION BY date_key, country, city ORDER BY sum(uvs) DESC, story_id
        ) AS city_rank
    FROM points
    GROUP BY date_key, country, city, story_id
)
SELECT today.*, eve.city_rank AS previous_rank, eve.city_rank - today.city_rank AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS eve ON eve.story_id = today.story_id
    AND eve.country IS NOT DISTINCT FROM today.country
    AND eve.city IS NOT DISTINCT FROM today.city
    AND strptime(eve.date_key::VARCHAR, '%Y%m%d') + INTERVAL 1 DAY
        = strptime(today.date_key::VARCHAR, '%Y%m%d')
