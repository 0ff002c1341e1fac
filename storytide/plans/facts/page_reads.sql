-- Every time a page view names a story.
-- uses: hit_dimensions
SELECT *, dim_value AS story_id
FROM hit_dimensions
WHERE hit_type = 'PAGE' AND dim_index = 7 AND dim_value IS NOT NULL
