-- uses: page_reads
WITH reads AS (
    SELECT DISTINCT date_trunc('hour', visit_start) AS window_start, story_id, session_id,
        exported_at >= window_start + INTERVAL 4 HOUR AS late
    FROM page_reads
)
SELECT window_start, story_id, count(*) FILTER (NOT late) AS punctual_sessions,
    count(*) FILTER (late) AS late_sessions,
    window_start + INTERVAL 4 HOUR <= (SELECT max(exported_at) FROM web_sessions) AS closed
FROM reads
GROUP BY window_start, story_id
