-- The story fact with each row's days before the last session day.
-- uses: story_fact, session_span
SELECT *, (SELECT last_day FROM session_span) - strptime(visit_date, '%Y%m%d')::DATE AS age
FROM story_fact
