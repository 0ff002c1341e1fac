-- uses: stored_row_terms
WITH done AS (SELECT max(job_number) AS last_job FROM topic_log WHERE flag = 1),
pending AS (SELECT * FROM body_history JOIN done ON coalesce(job_number > last_job, true)),
staged AS (
    SELECT story_id, term AS token, sum(occurrences)::BIGINT AS occurrences
    FROM stored_row_terms JOIN done ON coalesce(job_number > last_job, true)
    GROUP BY story_id, term
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY sum(occurrences) DESC, term) <= 6
), verdict AS (
    SELECT count(*) = (
        SELECT sum(distinct_story_load)
        FROM body_ledger JOIN done ON coalesce(job_number > last_job, true)
    ) AND (count(*) - (SELECT count(DISTINCT story_id) FROM staged)) * 200 <= count(*) AS promoted
    FROM pending
)
SELECT *
FROM staged
JOIN (SELECT story_id, max(job_number) AS job_number FROM pending GROUP BY ALL) USING (story_id)
WHERE (SELECT promoted FROM verdict)
