-- uses: recent_advisor_reads, story_keywords
SELECT token,
    count(DISTINCT full_visitor_id) FILTER (city = 'Hong Kong') AS hong_kong_readers,
    count(DISTINCT full_visitor_id) FILTER (city = 'London') AS london_readers,
    count(DISTINCT full_visitor_id) FILTER (city = 'New York') AS new_york_readers,
    count(DISTINCT full_visitor_id) AS readers, count(DISTINCT story_id) AS stories
FROM recent_advisor_reads JOIN story_keywords USING (story_id)
GROUP BY token
HAVING count(DISTINCT city) = 3
