-- uses: fact_history_repair
SELECT DISTINCT date_key, country, city, latitude, longitude, daily_rank, story_id, headline,
    primary_site, published_at, uvs
FROM fact_history_repair
WHERE daily_rank <= 10
