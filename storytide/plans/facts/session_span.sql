-- The first and the last day with a session.
SELECT strptime(min(visit_date), '%Y%m%d')::DATE AS first_day,
    strptime(max(visit_date), '%Y%m%d')::DATE AS last_day
FROM web_sessions
