SELECT *, count(*) OVER (PARTITION BY story_id) AS versions
FROM (SELECT DISTINCT * FROM story_metadata WHERE story_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY story_id
    ORDER BY published_at DESC NULLS LAST, headline DESC NULLS LAST, body DESC NULLS LAST,
        summary DESC NULLS LAST, primary_site DESC NULLS LAST, story_type DESC NULLS LAST,
        ga_type DESC NULLS LAST
) = 1
