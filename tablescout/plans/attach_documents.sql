-- Exact hits with their table documents.
WITH current AS (
    SELECT doc_id, model, loaded_at, embedding FROM table_vectors
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1
),
usable AS (
    SELECT * FROM current
    WHERE embedding IS NOT NULL AND model = 'text-embed-small-384' AND len(embedding) = 384
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
questions AS (
    SELECT request_id, embedding FROM question_vectors
    WHERE model = 'text-embed-small-384' AND embedding IS NOT NULL AND len(embedding) = 384
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
knn AS (
    SELECT q.request_id, CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY
               round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(u.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])))), 0), 6), u.doc_id) AS INTEGER) AS rank,
           u.doc_id, round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(u.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])))), 0), 6) AS distance
    FROM questions q CROSS JOIN usable u
    QUALIFY rank <= 8
),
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
)
SELECT k.request_id, k.rank, k.doc_id, k.distance, d.document, d.column_count
FROM knn k LEFT JOIN docs d ON d.id = k.doc_id
