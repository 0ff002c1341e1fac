-- One row: the last day and the run time of the highest accepted job, if there is one.
SELECT max(max_date) AS mark, max(sys_run_time) AS mark_run_time
FROM load_audit
WHERE job_number = (SELECT max(job_number) FROM load_audit WHERE flag = 1)
