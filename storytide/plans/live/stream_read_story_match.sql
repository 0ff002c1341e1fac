-- uses: page_reads
SELECT session_id, reads.story_id, visit_start, published_at IS NOT NULL AS matched, published_at,
    headline, primary_site
FROM (SELECT DISTINCT session_id, story_id, visit_start FROM page_reads) AS reads
LEFT JOIN story_metadata AS versions ON versions.story_id = reads.story_id
    AND published_at BETWEEN visit_start - INTERVAL 30 DAY AND visit_start + INTERVAL 24 HOUR
QUALIFY row_number() OVER (
    PARTITION BY session_id, reads.story_id
    ORDER BY published_at DESC, headline DESC NULLS LAST, body DESC NULLS LAST,
        summary DESC NULLS LAST, primary_site DESC NULLS LAST
) = 1
