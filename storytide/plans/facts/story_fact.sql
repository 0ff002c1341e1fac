-- uses: story_rank_by_location, story_readers_by_area, story_current_version
SELECT visit_date, country, city, latitude, longitude,
    coalesce(functional_area, 'n/a') AS functional_area, uvs, uvs_by_fa,
    story_id, primary_site, published_at, headline, daily_rank
FROM story_rank_by_location
LEFT JOIN story_readers_by_area USING (visit_date, country, city, story_id)
LEFT JOIN story_current_version USING (story_id)
