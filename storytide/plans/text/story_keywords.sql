-- uses: document_term_matrix
SELECT story_id, term AS token, occurrences,
    (row_number() OVER (PARTITION BY story_id ORDER BY occurrences DESC, term))::INT AS word_rank
FROM document_term_matrix
QUALIFY word_rank <= 6
