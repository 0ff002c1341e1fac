-- uses: story_current_version, body_texts
SELECT story_id, clean_text
FROM story_current_version LEFT JOIN body_texts ON body_hash = md5(body)
