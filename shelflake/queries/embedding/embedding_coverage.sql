SELECT dwid, brand, count(*) AS products, count(*) - count(last_updated) AS missing,
       count(*) FILTER (len(embedding) = 64 AND len([x FOR x IN embedding IF x <> 0]) > 0) AS usable,
       products - missing - usable AS unusable, usable / products AS coverage
FROM fact_products LEFT JOIN product_embeddings USING (id)
GROUP BY dwid, brand
