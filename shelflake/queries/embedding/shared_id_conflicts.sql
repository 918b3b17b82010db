SELECT id, string_agg(DISTINCT brand, ',' ORDER BY brand) AS brands,
       count(DISTINCT title) FILTER (is_latest) AS titles,
       count(DISTINCT dwid) FILTER (is_shared) AS shared_days,
       id IN (SELECT id FROM product_embeddings) AS embedded
FROM (
    SELECT *, dwid = max(dwid) OVER (PARTITION BY brand, id) AS is_latest,
           count(*) OVER (PARTITION BY id, dwid) > 1 AS is_shared
    FROM fact_products
)
GROUP BY id
HAVING count(DISTINCT brand) > 1
