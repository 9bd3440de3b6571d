-- Tables whose row-count statistic is positive.
SELECT * FROM cat_tables WHERE num_rows > 0
