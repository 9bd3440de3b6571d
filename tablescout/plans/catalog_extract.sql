-- One row per column of a populated, in-scope table, with both comments.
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
)
SELECT * FROM extract ORDER BY owner, table_name, column_id NULLS LAST
