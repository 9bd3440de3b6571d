-- Objects with columns but no table row, with their object type.
WITH orphans AS (
    SELECT c.owner, c.table_name, COUNT(*) AS column_count
    FROM cat_columns c
    WHERE NOT EXISTS (SELECT 1 FROM cat_tables t WHERE t.owner = c.owner AND t.table_name = c.table_name)
    GROUP BY c.owner, c.table_name
)
SELECT o.owner, o.table_name, o.column_count, tc.table_type AS object_type
FROM orphans o LEFT JOIN cat_table_comments tc ON tc.owner = o.owner AND tc.table_name = o.table_name
