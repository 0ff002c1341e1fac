-- uses: page_reads
WITH views AS (
    SELECT *, visit_start + to_milliseconds(coalesce(hit_ms, 0)) AS moment FROM page_reads
), paused AS (
    SELECT *, moment > lag(moment) OVER visitor + INTERVAL 30 MINUTE AS after_pause
    FROM views WINDOW visitor AS (PARTITION BY full_visitor_id ORDER BY moment)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER visitor AS spell
    FROM paused WINDOW visitor AS (PARTITION BY full_visitor_id ORDER BY moment)
)
SELECT full_visitor_id, min(moment) AS spell_start, max(moment) AS spell_end,
    count(DISTINCT (session_id, hit_position)) AS page_views,
    count(DISTINCT session_id) AS sessions, count(DISTINCT story_id) AS stories,
    first(story_id ORDER BY moment, story_id) AS entry_story_id
FROM numbered
GROUP BY full_visitor_id, spell
