-- uses: page_reads, story_current_version, last_accepted_job
SELECT * EXCLUDE (versions),
    (SELECT coalesce(max(job_number), 0) + 1 FROM load_audit) AS job_number,
    count(*) OVER () + (
        SELECT coalesce(sum(accumulated_story_load), 0)::BIGINT
        FROM body_ledger
        WHERE job_number = (SELECT max(job_number) FROM body_ledger)
    ) AS accumulated_story_load
FROM story_current_version
WHERE story_id NOT IN (SELECT story_id FROM body_history)
    AND story_id IN (
        SELECT story_id FROM page_reads
        WHERE visit_date > (SELECT coalesce(mark, '') FROM last_accepted_job)
    )
