-- uses: story_current_version
WITH kept AS (
    SELECT * FROM body_history
    QUALIFY row_number() OVER (
        PARTITION BY story_id
        ORDER BY job_number DESC, published_at DESC NULLS LAST, headline DESC NULLS LAST,
            body DESC NULLS LAST, summary DESC NULLS LAST, primary_site DESC NULLS LAST,
            story_type DESC NULLS LAST, ga_type DESC NULLS LAST
    ) = 1
), changed AS (
    SELECT * EXCLUDE (versions) FROM story_current_version
    EXCEPT
    SELECT * EXCLUDE (job_number) FROM kept
)
SELECT *, (SELECT coalesce(max(job_number), 0) + 1 FROM body_history) AS job_number,
    if(story_id IN (SELECT story_id FROM kept), 'update', 'insert') AS merge_action
FROM changed
UNION ALL
SELECT *, 'keep' FROM kept WHERE story_id NOT IN (SELECT story_id FROM changed)
