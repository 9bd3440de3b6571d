-- Exact nearest stored vectors for every valid question vector.
WITH current AS (
    SELECT doc_id, model, loaded_at, embedding FROM table_vectors
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY loaded_at DESC) = 1
),
usable AS (
    SELECT * FROM current
    WHERE embedding IS NOT NULL AND model = 'text-embed-small-384' AND len(embedding) = 384
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
questions AS (
    SELECT request_id, embedding FROM question_vectors
    WHERE model = 'text-embed-small-384' AND embedding IS NOT NULL AND len(embedding) = 384
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
knn AS (
    SELECT q.request_id, CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY
               round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(u.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])))), 0), 6), u.doc_id) AS INTEGER) AS rank,
           u.doc_id, round(greatest(1 - list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])) / (sqrt(list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(q.embedding AS DOUBLE[]))) * sqrt(list_dot_product(CAST(u.embedding AS DOUBLE[]), CAST(u.embedding AS DOUBLE[])))), 0), 6) AS distance
    FROM questions q CROSS JOIN usable u
    QUALIFY rank <= 8
)
SELECT request_id, rank, doc_id, distance FROM knn
