-- uses: story_current_version, page_reads
SELECT story_id, versions, (sum(versions) OVER ())::BIGINT AS violations
FROM story_current_version
WHERE versions > 1
    AND story_id IN (SELECT story_id FROM page_reads)
    AND story_id NOT IN (SELECT story_id FROM body_history)
