-- uses: stories_by_first_job
WITH days AS (
    SELECT visit_date::INT AS date_key, if(age >= 7, 1, 2)::BIGINT AS job_number,
        count(*) AS fact_rows, count(DISTINCT facts.story_id) AS stories,
        count(DISTINCT known.story_id) AS stored_bodies
    FROM facts_by_age AS facts LEFT JOIN story_current_version AS known USING (story_id)
    GROUP BY ALL
)
SELECT *, (sum(fact_rows) OVER (PARTITION BY job_number))::BIGINT AS job_entry,
    (SELECT count(*) FROM stories_by_first_job AS s WHERE s.job_number = days.job_number)
        AS job_new_stories
FROM days
