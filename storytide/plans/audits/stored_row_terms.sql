-- The term counts of each stored story row, repeated rows apart.
-- uses: body_words
SELECT row_id, job_number, story_id, token AS term, count(*) AS occurrences
FROM (SELECT *, row_number() OVER () AS row_id FROM body_history)
JOIN body_words ON body_hash = md5(body)
WHERE length(token) >= 3 AND NOT on_standard_list AND NOT on_custom_list
GROUP BY ALL
