-- Current vectors retrieval must skip, with the first reason.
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
r AS (
    SELECT doc_id,
           CASE WHEN embedding IS NULL THEN 'null'
                WHEN model <> 'text-embed-small-384' THEN 'model'
                WHEN len(embedding) <> 384 THEN 'dimension'
                WHEN NOT coalesce(list_bool_or(list_transform(embedding, lambda x: x <> 0)), false) THEN 'zero'
           END AS reason
    FROM current
)
SELECT doc_id, reason FROM r WHERE reason IS NOT NULL
