-- Each request's first delivery decoded into message and history.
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
)
SELECT request_id, received_at, parse_status, message, history FROM decoded
