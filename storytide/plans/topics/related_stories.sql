-- uses: story_keywords
SELECT a.story_id,
    (row_number() OVER (PARTITION BY a.story_id ORDER BY count(*) DESC, b.story_id))::INT
        AS match_rank,
    b.story_id AS related_story_id, count(*)::INT AS shared_keywords
FROM story_keywords AS a JOIN story_keywords AS b ON a.token = b.token AND a.story_id <> b.story_id
GROUP BY a.story_id, b.story_id
HAVING count(*) >= 2
QUALIFY match_rank <= 3
