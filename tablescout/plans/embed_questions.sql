-- The hashing embedding of every valid question.
WITH firsts AS (
    SELECT request_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
    FROM chat_requests GROUP BY request_id
),
typed AS (
    SELECT request_id, received_at, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS t
    FROM firsts
),
typed2 AS (
    SELECT *, CASE WHEN t = 'OBJECT' THEN json_type(body, '$.message') END AS mt,
              CASE WHEN t = 'OBJECT' THEN json_type(body, '$.history') END AS ht
    FROM typed
),
parsed AS (
    SELECT request_id, received_at,
           CASE WHEN t IS DISTINCT FROM 'OBJECT' OR (ht IS NOT NULL AND ht <> 'ARRAY') THEN 'malformed'
                WHEN mt IS NOT NULL AND mt <> 'VARCHAR' THEN 'bad_message'
                ELSE 'ok' END AS parse_status,
           body, ht
    FROM typed2
),
decoded AS (
    SELECT request_id, received_at, parse_status,
           CASE WHEN parse_status = 'ok' THEN coalesce(body ->> '$.message', '') END AS message,
           CASE WHEN parse_status = 'ok' AND ht IS NULL THEN []
                WHEN parse_status = 'ok' THEN list_transform(
                    CAST(json_extract(body, '$.history') AS JSON[]),
                    lambda e: {'role': CASE WHEN json_type(e, '$.role') = 'VARCHAR' THEN e ->> '$.role' END,
                          'content': CASE WHEN json_type(e, '$.content') = 'VARCHAR'
                                          THEN e ->> '$.content' END}) END AS history
    FROM parsed
),
validated AS (
    SELECT request_id, received_at,
           CASE WHEN parse_status = 'ok' THEN regexp_replace(message, '^[\t\n\x{0B}\x{0C}\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\x{0C}\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') END AS message,
           parse_status
    FROM decoded
),
checked AS (
    SELECT request_id, received_at, message,
           parse_status = 'ok' AND message <> '' AS valid,
           CASE WHEN parse_status = 'ok' AND message = '' THEN 'Empty message'
                WHEN parse_status = 'malformed' THEN 'Malformed request body'
                WHEN parse_status = 'bad_message' THEN 'Message must be a string' END AS error
    FROM validated
),
qsrc AS (SELECT request_id, message FROM checked WHERE valid),
qwords AS (
    SELECT request_id AS k, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}]+')) AS w FROM qsrc
),
qhashed AS (
    SELECT k, ('0x' || substr(md5(w), 1, 8))::UBIGINT AS h FROM qwords
),
qbuckets AS (
    SELECT k, CAST(h % 384 AS INTEGER) AS b, sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS v
    FROM qhashed GROUP BY k, h % 384
),
qvectors AS (
    SELECT s.request_id AS k,
           list(CAST(coalesce(bk.v, 0) AS FLOAT) ORDER BY g.b) AS embedding
    FROM qsrc s CROSS JOIN (SELECT range AS b FROM range(384)) g
    LEFT JOIN qbuckets bk ON bk.k = s.request_id AND bk.b = g.b
    GROUP BY s.request_id
)
SELECT k AS request_id, embedding FROM qvectors
