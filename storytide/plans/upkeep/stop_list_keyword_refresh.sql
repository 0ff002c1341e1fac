-- uses: story_keywords
WITH earlier AS (
    SELECT story_id, token, count(*) AS occurrences,
        (row_number() OVER (PARTITION BY story_id ORDER BY count(*) DESC, token))::INT AS word_rank
    FROM story_current_version JOIN body_words ON body_hash = md5(body)
    WHERE length(token) >= 3 AND NOT on_standard_list
    GROUP BY story_id, token
    QUALIFY word_rank <= 6
)
SELECT story_id, token, 'removed' AS change_type, occurrences, word_rank
FROM earlier ANTI JOIN story_keywords USING (story_id, token)
UNION ALL
SELECT story_id, token, 'added', occurrences, word_rank
FROM story_keywords ANTI JOIN earlier USING (story_id, token)
