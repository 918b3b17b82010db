WITH measured AS (
    SELECT id, CAST(len(embedding) AS INTEGER) AS dimensions,
           CASE WHEN embedding IS NOT NULL THEN sqrt(coalesce(list_sum([x * x FOR x IN embedding]), 0)) END AS norm
    FROM product_embeddings
)
SELECT id, 'orphan' AS problem, dimensions, norm FROM measured ANTI JOIN fact_products USING (id)
UNION ALL
SELECT id, CASE WHEN dimensions IS NULL THEN 'null_vector' WHEN dimensions <> 64 THEN 'wrong_length'
                WHEN norm = 0 THEN 'zero_vector' WHEN abs(norm - 1) > 0.01 THEN 'not_unit' END AS problem,
       dimensions, norm
FROM measured
WHERE problem IS NOT NULL
