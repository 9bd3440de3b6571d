-- The trimmed code of every fenced block of every reply.
WITH b AS (
    SELECT request_id, attempt, regexp_extract_all(reply, '(?s)```(.*?)```', 1) AS blocks
    FROM model_replies WHERE reply IS NOT NULL
),
e AS (SELECT request_id, attempt, blocks, unnest(generate_series(1, len(blocks))) AS i FROM b)
SELECT request_id, attempt, CAST(i AS INTEGER) AS block_no,
       regexp_replace(regexp_replace(blocks[i], '^(?i:sql)', ''), '^[\t\n\x{0B}\x{0C}\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS code
FROM e
