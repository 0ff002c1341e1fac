-- uses: page_reads
WITH readers AS (
    SELECT DISTINCT story_id, full_visitor_id, visit_day AS read_date,
        date_trunc('month', visit_day)::DATE AS month_start
    FROM page_reads
), firsts AS (
    SELECT *, min(read_date) OVER (PARTITION BY story_id, full_visitor_id, month_start) AS first_date
    FROM readers
), days AS (
    SELECT story_id, read_date, month_start, count(*) AS day_readers,
        count(*) FILTER (read_date = first_date) AS first_time_readers
    FROM firsts GROUP BY ALL
)
SELECT *, (sum(first_time_readers) OVER (
    PARTITION BY story_id, month_start ORDER BY read_date
))::BIGINT AS month_readers
FROM days
