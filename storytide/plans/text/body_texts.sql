-- The paragraph text and the cleaned text of every distinct body, delivered or stored.
-- Of the named character references, only the common ones are spelled out here.
WITH pieces AS (
    SELECT md5(body) AS body_hash, regexp_split_to_array(
        regexp_replace(
            body,
            '(?is)<!--.*?(-->|\z)|<script\b.*?(</script\s*>|\z)|<style\b.*?(</style\s*>|\z)',
            '', 'g'
        ),
        '(?i)<p([\s/][^>]*)?>'
    )[2:] AS parts
    FROM (SELECT body FROM story_metadata UNION SELECT body FROM body_history)
    WHERE body IS NOT NULL
), encoded AS (
    SELECT body_hash, len(parts)::INT AS paragraphs,
        array_to_string(list_transform(parts, lambda part: regexp_replace(
            regexp_replace(part, '(?is)</(p|div|article|section|body)\s*>.*', ''), '<[^>]*>', '', 'g'
        )), ' ') AS content
    FROM pieces
), decoded AS (
    SELECT body_hash, paragraphs, coalesce(array_to_string(list_transform(
        regexp_extract_all(content, '&#?\w+;|&|[^&]+'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
            WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || piece[4:-2])::INT)
            ELSE coalesce(MAP {
                '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                '&nbsp;': chr(160), '&copy;': '©', '&middot;': '·'
            }[piece], piece)
        END
    ), ''), '') AS paragraph_text
    FROM encoded
)
SELECT *, lower(paragraph_text)
    .replace(chr(10), '')
    .regexp_replace('@[\p{L}\p{N}_]+', '', 'g')
    .regexp_replace('[\p{P}\p{S}]', '', 'g')
    .regexp_replace('[0-9]', '', 'g')
    .regexp_replace('http[\p{L}\p{N}_]+', '', 'g')
    .regexp_replace('[ \t]{2,}', '', 'g')
    .regexp_replace('^ ', '')
    .regexp_replace(' $', '') AS clean_text
FROM decoded
