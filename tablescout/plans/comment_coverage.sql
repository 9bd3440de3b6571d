-- Per owner: tables and columns, and how many of each carry a comment.
WITH tc AS (SELECT owner, table_name FROM cat_table_comments
            WHERE comments IS NOT NULL AND trim(comments) <> ''),
cc AS (SELECT owner, table_name, column_name FROM cat_column_comments
       WHERE comments IS NOT NULL AND trim(comments) <> ''),
per_table AS (
    SELECT c.owner, c.table_name, COUNT(*) AS n_cols, COUNT(cc.column_name) AS n_commented
    FROM cat_columns c
    LEFT JOIN cc ON cc.owner = c.owner AND cc.table_name = c.table_name AND cc.column_name = c.column_name
    GROUP BY c.owner, c.table_name
)
SELECT t.owner, COUNT(*) AS tables, COUNT(tc.table_name) AS commented_tables,
       CAST(coalesce(SUM(p.n_cols), 0) AS BIGINT) AS columns,
       CAST(coalesce(SUM(p.n_commented), 0) AS BIGINT) AS commented_columns
FROM cat_tables t
LEFT JOIN tc ON tc.owner = t.owner AND tc.table_name = t.table_name
LEFT JOIN per_table p ON p.owner = t.owner AND p.table_name = t.table_name
GROUP BY t.owner
