-- Per export file: UTF-8 unless any line holds invalid UTF-8.
SELECT file_name,
       CASE WHEN bool_and(try(decode(raw)) IS NOT NULL) THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
       COUNT(*) AS lines
FROM export_lines GROUP BY file_name
