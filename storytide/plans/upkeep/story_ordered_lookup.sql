-- uses: story_text_publish
WITH archive AS (
    SELECT story_id, row_number() OVER (ORDER BY story_id) AS story_position,
        story_current_version.headline, body, topics
    FROM story_current_version JOIN story_text_publish USING (story_id)
), request AS (
    SELECT DISTINCT story_id FROM fact_history
    WHERE date_key = (SELECT max(date_key) FROM fact_history)
)
SELECT story_id, story_position IS NOT NULL AS found, story_position, headline, body, topics
FROM request LEFT JOIN archive USING (story_id)
