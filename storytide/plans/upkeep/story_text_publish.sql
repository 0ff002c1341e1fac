-- uses: story_keywords
SELECT story_id, primary_site, published_at, headline, story_text,
    coalesce(token_count, 0) AS token_count, topics
FROM story_current_version
LEFT JOIN (
    SELECT story_id, string_agg(token, ' ' ORDER BY token_position) AS story_text,
        count(*) AS token_count
    FROM story_tokens GROUP BY ALL
) USING (story_id)
LEFT JOIN (
    SELECT story_id, string_agg(token, ', ' ORDER BY word_rank) AS topics
    FROM story_keywords GROUP BY ALL
) USING (story_id)
