-- The true distinct readers of each topic over the one, two and seven days up to each day.
-- uses: topic_reads
WITH readers AS (SELECT DISTINCT token, visit_day AS read_day, full_visitor_id FROM topic_reads)
SELECT token, visit_date,
    count(DISTINCT full_visitor_id) FILTER (read_day = visit_day) AS readers_1d,
    count(DISTINCT full_visitor_id) FILTER (read_day >= visit_day - 1) AS readers_2d,
    count(DISTINCT full_visitor_id) AS readers_7d
FROM (SELECT DISTINCT token, visit_date, visit_day FROM topic_reads) JOIN readers USING (token)
WHERE read_day BETWEEN visit_day - 6 AND visit_day
GROUP BY token, visit_date
