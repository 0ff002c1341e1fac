-- Every read once per keyword of its story.
-- uses: page_reads, story_keywords
SELECT page_reads.*, token FROM page_reads JOIN story_keywords USING (story_id)
