WITH span AS (
    SELECT strptime(min(date_key)::VARCHAR, '%Y%m%d') AS first_day,
        strptime(max(date_key)::VARCHAR, '%Y%m%d') AS last_day
    FROM fact_history
), calendar AS (
    SELECT strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d')::INT
        AS date_key
    FROM span
), days AS (
    SELECT date_key, count(DISTINCT sys_run_time) AS loads, count(sys_run_time) AS fact_rows
    FROM calendar LEFT JOIN fact_history USING (date_key)
    GROUP BY date_key
)
SELECT *, CASE loads WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'multiple' END AS day_state,
    (SELECT min(job_number) FROM load_audit WHERE flag = 1 AND max_date::INT >= date_key) AS due_job
FROM days
