WITH loads AS (SELECT date_key, sys_run_time, count(*) AS entry FROM fact_history GROUP BY ALL)
SELECT coalesce(job_number, 0) AS job_number, date_key, sys_run_time, entry,
    coalesce(sum(entry) OVER (PARTITION BY jobs.job_number) = audited, false)::INT AS job_success
FROM loads
LEFT JOIN (SELECT DISTINCT job_number, sys_run_time FROM load_audit) AS jobs USING (sys_run_time)
LEFT JOIN (SELECT job_number, sum(entry) AS audited FROM load_audit GROUP BY ALL) USING (job_number)
