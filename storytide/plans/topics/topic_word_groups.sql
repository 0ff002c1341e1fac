-- uses: topic_cooccurrence
WITH RECURSIVE picks AS (
    SELECT token, first(partner ORDER BY jaccard DESC, partner) AS partner
    FROM (
        SELECT token_a AS token, token_b AS partner, jaccard FROM topic_cooccurrence
        UNION ALL
        SELECT token_b, token_a, jaccard FROM topic_cooccurrence
    )
    GROUP BY token
), links(origin, goal) AS (
    SELECT token, partner FROM picks UNION SELECT partner, token FROM picks
), reached(token, other) AS (
    SELECT DISTINCT token, token FROM story_keywords
    UNION
    SELECT token, goal FROM reached JOIN links ON origin = other
)
SELECT token, partner, min(other) AS group_label, count(*) AS group_size
FROM reached LEFT JOIN picks USING (token)
GROUP BY ALL
