-- uses: story_fact
SELECT * FROM story_fact
