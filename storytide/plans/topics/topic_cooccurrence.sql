-- uses: story_keywords
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY token) AS alone FROM story_keywords),
pairs AS (
    SELECT a.token AS token_a, b.token AS token_b, count(*) AS stories,
        a.alone AS stories_a, b.alone AS stories_b
    FROM counted AS a JOIN counted AS b ON a.story_id = b.story_id AND a.token < b.token
    GROUP BY ALL
)
SELECT *, stories / (stories_a + stories_b - stories) AS jaccard,
    stories * (SELECT count(DISTINCT story_id) FROM story_keywords) / (stories_a * stories_b) AS lift
FROM pairs
WHERE stories >= 2
