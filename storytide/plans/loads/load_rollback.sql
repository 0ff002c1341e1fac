-- uses: load_reconciliation
WITH undone AS (
    SELECT job_number FROM (
        SELECT job_number FROM load_audit
        UNION SELECT job_number FROM body_history
        UNION SELECT job_number FROM body_ledger
    )
    WHERE job_number >= (
        SELECT max(job_number)
        FROM load_reconciliation SEMI JOIN load_audit USING (job_number, sys_run_time)
        WHERE job_success = 0
    )
), runs AS (
    SELECT sys_run_time, min(job_number) AS job_number
    FROM load_audit JOIN undone USING (job_number) GROUP BY ALL
)
SELECT job_number,
    (
        SELECT count(*) FROM fact_history JOIN runs USING (sys_run_time)
        WHERE runs.job_number = undone.job_number
    ) AS removed_facts,
    (SELECT count(*) FROM body_history WHERE job_number = undone.job_number) AS removed_stories,
    (SELECT count(*) FROM fact_history ANTI JOIN runs USING (sys_run_time)) AS remaining_facts,
    (SELECT count(*) FROM body_history ANTI JOIN undone USING (job_number)) AS remaining_stories,
    (
        SELECT max(max_date) FROM load_audit ANTI JOIN undone USING (job_number)
        GROUP BY job_number HAVING bool_or(flag = 1) ORDER BY job_number DESC LIMIT 1
    ) AS mark,
    coalesce((
        SELECT sum(accumulated_story_load) FROM body_ledger ANTI JOIN undone USING (job_number)
        GROUP BY job_number ORDER BY job_number DESC LIMIT 1
    ), 0)::BIGINT AS accumulated_stories
FROM undone
