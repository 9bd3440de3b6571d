-- Per owner and data type: columns and distinct tables, among objects that are tables.
SELECT c.owner, c.data_type, COUNT(*) AS columns, COUNT(DISTINCT c.table_name) AS tables
FROM cat_columns c
WHERE EXISTS (SELECT 1 FROM cat_tables t WHERE t.owner = c.owner AND t.table_name = c.table_name)
GROUP BY c.owner, c.data_type
