-- uses: story_tokens
WITH scores AS (
    SELECT trim(lower(word), ' ') AS token, min(score) AS score
    FROM sentiment_lexicon
    WHERE word IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT sentiment_lexicon.score) = 1
)
SELECT story_id, count(*) FILTER (score > 0) AS positive_words,
    count(*) FILTER (score < 0) AS negative_words, coalesce(sum(score), 0)::BIGINT AS sentiment,
    CASE sign(sentiment) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS tone
FROM story_current_version LEFT JOIN story_tokens USING (story_id) LEFT JOIN scores USING (token)
GROUP BY story_id
