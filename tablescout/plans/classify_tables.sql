-- Each table labelled by the first name rule it matches.
SELECT owner, table_name,
       CASE WHEN table_name LIKE 'XLA_GLT_%' THEN 'XLA Temp Tables'
            WHEN table_name LIKE 'XLA_%' THEN 'XLA Other'
            WHEN table_name LIKE '%$%' THEN 'System/IOT Tables'
            WHEN table_name LIKE 'SYS_%' THEN 'System Tables'
            ELSE 'Real GL Tables' END AS table_category
FROM cat_tables
