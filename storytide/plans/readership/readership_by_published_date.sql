-- uses: page_reads, story_current_version
SELECT visit_date, published_at::DATE AS published_date,
    (visit_day - published_at::DATE)::INT AS age_days,
    count(*) AS story_reads, count(DISTINCT story_id) AS stories,
    count(*) / sum(count(*)) OVER (PARTITION BY visit_date) AS day_share
FROM (SELECT DISTINCT visit_date, visit_day, full_visitor_id, story_id FROM page_reads)
LEFT JOIN story_current_version USING (story_id)
GROUP BY visit_date, visit_day, published_at::DATE
