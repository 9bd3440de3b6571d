-- Tables whose OWNER.TABLE_NAME id is shared with another table.
WITH ids AS (SELECT DISTINCT owner, table_name, owner || '.' || table_name AS id FROM cat_tables)
SELECT id, owner, table_name, COUNT(*) OVER (PARTITION BY id) AS id_members
FROM ids
QUALIFY id_members > 1
