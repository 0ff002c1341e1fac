-- uses: fact_history_repair, stored_row_terms
WITH places AS (
    SELECT date_key, story_id, max(uvs) AS uvs
    FROM fact_history_repair
    GROUP BY date_key, story_id, country, city, latitude, longitude
), done AS (
    SELECT max(job_number) FROM topic_log WHERE flag = 1
)
SELECT date_key,
    CASE
        WHEN story_id IN (SELECT story_id FROM stored_row_terms WHERE job_number <= (FROM done))
            THEN 'covered'
        WHEN story_id IN (SELECT story_id FROM body_history WHERE job_number <= (FROM done))
            THEN 'no_text'
        WHEN story_id IN (SELECT story_id FROM body_history) THEN 'waiting'
        WHEN story_id IN (SELECT story_id FROM story_metadata) THEN 'not_stored'
        ELSE 'unknown'
    END AS topic_state,
    count(DISTINCT story_id) AS stories, sum(uvs)::BIGINT AS story_reads,
    sum(uvs) / nullif(sum(sum(uvs)) OVER (PARTITION BY date_key), 0) AS day_share
FROM places
GROUP BY 1, 2
