-- The signed feature-hashing embedding of every table document.
WITH extract AS (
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
)
SELECT k AS id, embedding FROM vectors
