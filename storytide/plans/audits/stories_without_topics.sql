-- uses: html_paragraph_text, document_term_matrix
SELECT story_id, story_type, primary_site,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN paragraphs = 0 THEN 'no_paragraphs'
        WHEN md5(body) NOT IN (SELECT body_hash FROM body_words) THEN 'no_words'
        WHEN story_id NOT IN (SELECT story_id FROM story_tokens) THEN 'only_stop_words'
        ELSE 'only_short_words'
    END AS reason
FROM story_current_version JOIN html_paragraph_text USING (story_id)
WHERE story_id NOT IN (SELECT story_id FROM document_term_matrix)
