-- Per owner: scratch-named tables, their column rows, and whether the extract drops them.
WITH temp AS (SELECT owner, table_name FROM cat_tables WHERE table_name LIKE 'XLA_GLT_%'),
cols AS (
    SELECT c.owner, c.table_name, COUNT(*) AS n
    FROM cat_columns c JOIN temp t ON t.owner = c.owner AND t.table_name = c.table_name
    GROUP BY c.owner, c.table_name
)
SELECT t.owner, COUNT(*) AS temp_tables, CAST(coalesce(SUM(cols.n), 0) AS BIGINT) AS temp_columns,
       t.owner = 'GL' AS excluded
FROM temp t LEFT JOIN cols ON cols.owner = t.owner AND cols.table_name = t.table_name
GROUP BY t.owner
