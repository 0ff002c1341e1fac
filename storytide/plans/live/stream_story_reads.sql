-- uses: page_reads
SELECT session_id, story_id, full_visitor_id, visit_date, country, city,
    count(DISTINCT hit_position) AS page_views,
    min(visit_start + to_microseconds(1000 * coalesce(hit_ms, 0))) AS first_read_at
FROM page_reads
GROUP BY ALL
