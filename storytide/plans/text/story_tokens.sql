-- uses: story_current_version, body_words
SELECT story_id, token_position, token
FROM story_current_version JOIN body_words ON body_hash = md5(body)
WHERE NOT on_standard_list AND NOT on_custom_list
