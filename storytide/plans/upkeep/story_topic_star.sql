-- uses: fact_history_repair, story_keywords
SELECT date_key, country, city, latitude, longitude, functional_area, story_id, primary_site,
    uvs, uvs_by_fa, daily_rank, token, word_rank
FROM fact_history_repair LEFT JOIN story_keywords USING (story_id)
