-- The age of each dated story in each session that reads it.
-- uses: page_reads, story_current_version
SELECT primary_site, greatest(epoch_us(visit_start) - epoch_us(published_at), 0) // 1000000 AS age
FROM (SELECT DISTINCT session_id, visit_start, story_id FROM page_reads)
JOIN story_current_version USING (story_id)
WHERE published_at IS NOT NULL
