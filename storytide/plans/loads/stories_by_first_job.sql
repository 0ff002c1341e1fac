-- Each known story that was read, with the first of two jobs a week apart to see it.
-- uses: facts_by_age
SELECT story_id, if(max(age) >= 7, 1, 2) AS job_number
FROM facts_by_age JOIN story_current_version USING (story_id)
GROUP BY story_id
