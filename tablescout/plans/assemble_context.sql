-- Each valid request's retrieved documents joined into one context.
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
),
qv AS (SELECT k AS request_id, embedding FROM qvectors
       WHERE list_bool_or(list_transform(embedding, lambda x: x <> 0))),
extract AS (
    SELECT c.owner, c.table_name, c.column_name, c.data_type, c.data_length, c.data_precision,
           c.nullable, c.column_id, tc.comments AS table_comment, cc.comments AS column_comment
    FROM cat_columns c
    JOIN cat_tables t ON t.owner = c.owner AND t.table_name = c.table_name
    LEFT JOIN cat_table_comments tc ON tc.owner = c.owner AND tc.table_name = c.table_name
    LEFT JOIN cat_column_comments cc
           ON cc.owner = c.owner AND cc.table_name = c.table_name AND cc.column_name = c.column_name
    WHERE c.owner IN ('APPS','GL','AP','AR','INV','ONT','PO','PA','HR','HXT','OKL','OKC','FA','BOM','VSCON')
      AND t.num_rows > 0
      AND NOT (c.owner = 'GL' AND c.table_name LIKE 'XLA_GLT_%')
),
lined AS (
    SELECT owner, table_name, column_name, column_id, coalesce(table_comment, '') AS description,
           '  - ' || column_name || ' (' || data_type
           || CASE WHEN data_length IS NOT NULL THEN '(' || CAST(data_length AS VARCHAR) || ')' ELSE '' END
           || ')'
           || CASE WHEN nullable = 'N' THEN ' NOT NULL' ELSE '' END
           || CASE WHEN coalesce(column_comment, '') <> '' THEN ' -- ' || column_comment ELSE '' END AS line
    FROM extract
),
docs AS (
    SELECT owner || '.' || table_name AS id,
           'Schema: ' || owner || chr(10) || 'Table: ' || table_name || chr(10)
           || CASE WHEN first(description ORDER BY column_id NULLS LAST, column_name) <> ''
                   THEN 'Description: ' || first(description ORDER BY column_id NULLS LAST, column_name)
                   ELSE '' END
           || chr(10) || 'Columns:' || chr(10)
           || string_agg(line, chr(10) ORDER BY column_id NULLS LAST, column_name) || chr(10) AS document,
           owner, table_name,
           first(description ORDER BY column_id NULLS LAST, column_name) AS description,
           count(*) AS column_count
    FROM lined
    GROUP BY owner, table_name
),
words AS (
    SELECT id AS k, unnest(regexp_extract_all(lower(document), '[\p{L}\p{N}]+')) AS w FROM docs
),
hashed AS (
    SELECT k, ('0x' || substr(md5(w), 1, 8))::UBIGINT AS h FROM words
),
buckets AS (
    SELECT k, CAST(h % 384 AS INTEGER) AS b, sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS v
    FROM hashed GROUP BY k, h % 384
),
vectors AS (
    SELECT s.id AS k,
           list(CAST(coalesce(bk.v, 0) AS FLOAT) ORDER BY g.b) AS embedding
    FROM docs s CROSS JOIN (SELECT range AS b FROM range(384)) g
    LEFT JOIN buckets bk ON bk.k = s.id AND bk.b = g.b
    GROUP BY s.id
),
corpus AS (
    SELECT d.*, v.embedding FROM docs d JOIN vectors v ON v.k = d.id
    WHERE list_bool_or(list_transform(v.embedding, lambda x: x <> 0))
),
hits AS (
    SELECT q.request_id, CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY
               round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])))), 0), 6), c.id) AS INTEGER) AS rank,
           c.id, round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(c.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])))), 0), 6) AS distance, c.column_count, c.document
    FROM qv q CROSS JOIN corpus c
    QUALIFY rank <= 8
),
contexts AS (
    SELECT v.request_id,
           coalesce(string_agg(h.document, chr(10) || chr(10) || '---' || chr(10) || chr(10)
                               ORDER BY h.rank), '') AS context,
           coalesce(list(h.id ORDER BY h.rank) FILTER (WHERE h.id IS NOT NULL), []) AS tables_used
    FROM (SELECT request_id FROM checked WHERE valid) v LEFT JOIN hits h ON h.request_id = v.request_id
    GROUP BY v.request_id
)
SELECT request_id, context, tables_used FROM contexts
