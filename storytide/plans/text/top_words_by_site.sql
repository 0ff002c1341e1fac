-- uses: document_term_matrix
SELECT primary_site, term, sum(occurrences)::BIGINT AS occurrences, count(*) AS stories,
    (rank() OVER (PARTITION BY primary_site ORDER BY sum(occurrences) DESC))::INT AS word_rank
FROM document_term_matrix JOIN story_current_version USING (story_id)
GROUP BY primary_site, term
QUALIFY word_rank <= 10
