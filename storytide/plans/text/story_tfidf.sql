-- uses: document_term_matrix
SELECT story_id, term, occurrences, story_frequency,
    occurrences * ln(
        (SELECT count(DISTINCT story_id) + 1 FROM document_term_matrix) / (story_frequency + 1)
    ) AS tfidf
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS story_frequency FROM document_term_matrix)
