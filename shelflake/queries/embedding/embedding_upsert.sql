WITH source AS (
    SELECT id, staged_at,
           [round_even(CAST(element AS DOUBLE) * 1e6, 0) / 1e6 + 0 FOR element IN embedding] AS vector
    FROM staged_vectors
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY stage_id DESC) = 1
), decided AS (
    SELECT *, CASE WHEN last_updated IS NULL THEN 'inserted' WHEN staged_at IS NULL THEN 'kept'
                   WHEN vector <> embedding THEN 'updated' ELSE 'unchanged' END AS action
    FROM source FULL JOIN product_embeddings USING (id)
)
SELECT id, action,
       if(action IN ('inserted', 'updated'), vector, embedding) AS embedding,
       make_timestamp(epoch_us(if(action IN ('inserted', 'updated'), staged_at, last_updated))) AS last_updated
FROM decided
