-- Table names found under two or more owners.
SELECT table_name, COUNT(DISTINCT owner) AS owner_count, list_sort(list(DISTINCT owner)) AS owners
FROM cat_tables
GROUP BY table_name
HAVING COUNT(DISTINCT owner) >= 2
