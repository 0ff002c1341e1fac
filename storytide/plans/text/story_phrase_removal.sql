-- uses: story_current_version, body_words
WITH phrases AS (
    SELECT DISTINCT regexp_extract_all(word, '[^\t-\r\x{85}\p{Z}]+') AS phrase
    FROM (
        SELECT word FROM custom_stop_words
        UNION VALUES
            ('contact the newsroom'),
            ('contact the newsroom at deskexample'),
            ('deskexample syndication')
    )
    WHERE len(phrase) > 1
), pieces AS MATERIALIZED (
    SELECT story_id, token_position, token, on_standard_list OR on_custom_list AS stopped
    FROM story_current_version LEFT JOIN body_words ON body_hash = md5(body)
), matches AS (
    SELECT story_id, token_position - place + 1 AS first_position, len(phrase) AS words
    FROM pieces
    JOIN (
        SELECT phrase, unnest(phrase) AS token, generate_subscripts(phrase, 1) AS place FROM phrases
    ) USING (token)
    GROUP BY story_id, first_position, phrase
    HAVING count(*) = len(phrase)
), covered AS (
    SELECT story_id, token_position, bool_or(token_position = first_position) AS opens
    FROM (SELECT *, first_position + unnest(range(words)) AS token_position FROM matches)
    GROUP BY ALL
)
SELECT story_id, count(*) FILTER (opens) AS phrase_matches, count(opens) AS phrase_words,
    string_agg(token, ' ' ORDER BY token_position) FILTER (opens IS NULL AND NOT stopped)
        AS story_text,
    count(*) FILTER (opens IS NULL AND NOT stopped) AS token_count
FROM pieces LEFT JOIN covered USING (story_id, token_position)
GROUP BY story_id
