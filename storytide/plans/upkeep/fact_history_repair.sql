SELECT DISTINCT *
FROM fact_history
QUALIFY sys_run_time = max(sys_run_time) OVER (PARTITION BY date_key)
