WITH jobs AS (
    SELECT job_number, sum(distinct_story_load)::BIGINT AS added,
        sum(accumulated_story_load)::BIGINT AS total
    FROM body_ledger GROUP BY ALL
), compared AS (
    SELECT *, lag(total, 1, 0) OVER (ORDER BY job_number) AS previous_load,
        (SELECT count(*) FROM body_history b WHERE b.job_number = jobs.job_number) AS stored_rows,
        (SELECT count(*) FROM body_history b WHERE b.job_number <= jobs.job_number) AS stored_total
    FROM jobs
)
SELECT job_number, added AS distinct_story_load, total AS accumulated_story_load, previous_load,
    (total - previous_load = added)::INT AS story_load_success,
    stored_rows, stored_total, stored_rows = added AS matches_store
FROM compared
