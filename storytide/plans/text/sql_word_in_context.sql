-- uses: story_current_version, body_words
WITH contexts AS (
    SELECT story_id, token_position, headline,
        coalesce(string_agg(token, ' ') OVER (story ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
            AS words_before,
        coalesce(string_agg(token, ' ') OVER (story ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
            AS words_after
    FROM story_current_version JOIN body_words ON body_hash = md5(body)
    WINDOW story AS (PARTITION BY story_id ORDER BY token_position)
    QUALIFY token = 'bond'
)
SELECT *, count(*) OVER (PARTITION BY story_id) AS mentions FROM contexts
