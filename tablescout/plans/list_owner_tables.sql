-- Every field of GL's tables whose names are not LIKE the scratch pattern.
SELECT * FROM cat_tables WHERE owner = 'GL' AND table_name NOT LIKE 'XLA_GLT_%'
