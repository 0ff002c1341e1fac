SELECT story_id, regexp_replace(headline, '[^a-z]', '', 'g') AS letters,
    regexp_replace(headline, '[^a-z0-9]', '', 'g') AS letters_and_digits
FROM story_metadata
