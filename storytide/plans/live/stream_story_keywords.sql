-- uses: story_keywords
SELECT story_keywords.*, published_at
FROM story_keywords JOIN story_current_version USING (story_id)
