-- The words of every distinct body, and the stop lists they are on.
-- uses: body_texts
WITH lists AS (
    SELECT body_hash, regexp_extract_all(clean_text, '[^\t-\r\x{85}\p{Z}]+') AS words
    FROM body_texts
), placed AS (
    SELECT body_hash, generate_subscripts(words, 1)::INT AS token_position, unnest(words) AS token
    FROM lists
)
SELECT *, coalesce(token IN (SELECT word FROM stop_words), false) AS on_standard_list,
    coalesce(token IN (SELECT word FROM custom_stop_words), false) AS on_custom_list
FROM placed
