-- uses: page_reads
SELECT visit_date,
    (SELECT count(*) FROM web_sessions AS w WHERE w.visit_date = s.visit_date) AS delivered_rows,
    count(*) AS sessions, count(DISTINCT full_visitor_id) AS visitors,
    coalesce(sum(len(hits)), 0)::BIGINT AS hit_count,
    (SELECT count(*) FROM page_reads AS r WHERE r.visit_date = s.visit_date) AS story_reads,
    max(visit_start) AS last_start
FROM (SELECT DISTINCT ON (session_id) * FROM web_sessions) AS s
GROUP BY visit_date
