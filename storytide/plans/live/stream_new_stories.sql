-- uses: page_reads, story_current_version
SELECT story_id, headline, primary_site, session_id AS first_session_id,
    visit_start AS first_visit_start, city AS first_city
FROM page_reads JOIN story_current_version USING (story_id)
WHERE story_id NOT IN (SELECT story_id FROM body_history)
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY visit_start, session_id) = 1
