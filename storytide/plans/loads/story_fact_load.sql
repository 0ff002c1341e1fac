-- uses: story_fact, last_accepted_job, session_span
SELECT visit_date::INT AS date_key, story_fact.* EXCLUDE (visit_date),
    last_day + INTERVAL 33 HOUR AS sys_run_time,
    (SELECT coalesce(max(job_number), 0) + 1 FROM load_audit) AS job_number
FROM story_fact
JOIN last_accepted_job ON mark IS NULL OR visit_date > mark
JOIN session_span ON mark_run_time::DATE IS DISTINCT FROM last_day + 1
