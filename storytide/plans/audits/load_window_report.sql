-- uses: last_accepted_job
WITH marked AS (
    SELECT session_id, visit_date, (SELECT mark FROM last_accepted_job) AS mark,
        exported_at > (SELECT mark_run_time FROM last_accepted_job) AS late
    FROM web_sessions
)
SELECT visit_date, mark, coalesce(visit_date > mark, true) AS pending,
    date_diff('day', strptime(mark, '%Y%m%d'), strptime(visit_date, '%Y%m%d'))::INT
        AS days_after_mark,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (visit_date <= mark AND late) AS skipped_sessions
FROM marked
GROUP BY visit_date, mark
