-- uses: fact_history_repair, story_keywords
WITH places AS (
    SELECT date_key, story_id, max(uvs) AS uvs
    FROM fact_history_repair
    GROUP BY date_key, story_id, country, city, latitude, longitude
), stories AS (
    SELECT date_key, story_id, sum(uvs)::BIGINT AS reads FROM places GROUP BY ALL
)
SELECT date_key, token, count(*) AS stories, sum(reads)::BIGINT AS story_reads,
    first(story_id ORDER BY reads DESC, story_id) AS lead_story_id, max(reads) AS lead_reads,
    first(headline ORDER BY reads DESC, story_id) AS lead_headline
FROM stories
LEFT JOIN story_keywords USING (story_id)
LEFT JOIN story_current_version USING (story_id)
GROUP BY ALL
