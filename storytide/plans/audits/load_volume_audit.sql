-- uses: story_fact
WITH days AS (SELECT visit_date AS max_date, count(*) AS entry FROM story_fact GROUP BY ALL)
SELECT (SELECT coalesce(max(job_number), 0) FROM load_audit)
        + row_number() OVER (ORDER BY max_date) AS job_number,
    max_date, entry, (entry BETWEEN 500000 AND 5000000)::INT AS flag,
    (5 * entry * count(*) OVER () BETWEEN sum(entry) OVER () AND 10 * sum(entry) OVER ())::INT
        AS scaled_flag
FROM days
