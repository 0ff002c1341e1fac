-- uses: story_tfidf
SELECT story_id, term AS token, occurrences, tfidf,
    (row_number() OVER (PARTITION BY story_id ORDER BY round(tfidf, 9) DESC, term))::INT AS word_rank
FROM story_tfidf
QUALIFY word_rank <= 6
