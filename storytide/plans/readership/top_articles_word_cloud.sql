-- uses: top_articles, document_term_matrix
WITH weights AS (
    SELECT visit_date, term, sum(occurrences * readers)::BIGINT AS weight, count(*) AS articles
    FROM top_articles JOIN document_term_matrix USING (story_id)
    GROUP BY ALL
)
SELECT *, weight / max(weight) OVER (PARTITION BY visit_date) AS relative_size
FROM weights
QUALIFY row_number() OVER (PARTITION BY visit_date ORDER BY weight DESC, term) <= 100
