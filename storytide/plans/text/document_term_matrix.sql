-- uses: story_tokens
SELECT story_id, token AS term, count(*) AS occurrences,
    (sum(count(*)) OVER (PARTITION BY story_id))::BIGINT AS story_terms
FROM story_tokens
WHERE length(token) >= 3
GROUP BY story_id, token
