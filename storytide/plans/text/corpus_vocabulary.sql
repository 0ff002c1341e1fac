-- uses: document_term_matrix
WITH terms AS (
    SELECT term, count(*) AS stories, sum(occurrences)::BIGINT AS occurrences,
        count(*) / (SELECT count(DISTINCT story_id) FROM document_term_matrix) AS story_share
    FROM document_term_matrix
    GROUP BY term
)
SELECT row_number() OVER (ORDER BY stories DESC, occurrences DESC, term) AS term_id, *,
    story_share > 0.25 AS stop_candidate
FROM terms
