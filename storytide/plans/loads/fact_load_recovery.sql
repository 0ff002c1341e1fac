-- uses: facts_by_age
WITH runs(job_number, run_age, oldest) AS (VALUES (1, 13, NULL), (2, 1, 12), (3, 0, 12))
SELECT job_number::BIGINT AS job_number, min(visit_date) AS min_date, max(visit_date) AS max_date,
    (SELECT last_day FROM session_span) - run_age + INTERVAL 12 HOUR AS sys_run_time,
    count(story_id) AS entry,
    (job_number <> 2 AND count(story_id) > 0)::INT AS flag,
    count(story_id) FILTER (job_number <> 2) AS production_rows
FROM runs LEFT JOIN facts_by_age ON age >= run_age AND age <= coalesce(oldest, age)
GROUP BY job_number, run_age
