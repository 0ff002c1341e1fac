-- uses: fact_history_repair, story_current_version
WITH relabelled AS (
    SELECT facts.* REPLACE (
        if(known.story_id IS NULL, facts.primary_site, known.primary_site) AS primary_site,
        if(known.story_id IS NULL, facts.published_at, known.published_at) AS published_at,
        if(known.story_id IS NULL, facts.headline, known.headline) AS headline
    )
    FROM fact_history_repair AS facts
    LEFT JOIN story_current_version AS known ON known.story_id = facts.story_id
), sides AS (
    SELECT *, 'old' AS side FROM fact_history
    UNION ALL SELECT *, 'new' FROM relabelled
    UNION ALL SELECT *, 'lost' FROM (FROM fact_history EXCEPT ALL FROM relabelled)
    UNION ALL SELECT *, 'gained' FROM (FROM relabelled EXCEPT ALL FROM fact_history)
), stories AS (
    SELECT sys_run_time, date_key, story_id[1] AS id_range, story_id,
        count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
        count(*) FILTER (side = 'lost') AS lost_rows,
        count(*) FILTER (side = 'gained') AS gained_rows
    FROM sides GROUP BY ALL
)
SELECT *, sum(old_rows - new_rows) OVER (PARTITION BY sys_run_time, date_key) = 0 AS counts_agree
FROM stories
QUALIFY lost_rows + gained_rows > 0
