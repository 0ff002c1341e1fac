SELECT job AS job_number,
    (SELECT count(*) FROM body_history WHERE job_number = job) AS stored_rows,
    (SELECT coalesce(sum(distinct_story_load), 0) FROM body_ledger WHERE job_number = job)::BIGINT
        AS ledger_count,
    (SELECT count(*) FROM topic_log WHERE job_number = job AND flag <> 1) AS failed_runs
FROM (
    SELECT job_number AS job FROM body_history
    UNION SELECT job_number FROM body_ledger
    UNION SELECT job_number FROM topic_log
)
WHERE job > ALL (SELECT job_number FROM topic_log WHERE flag = 1)
