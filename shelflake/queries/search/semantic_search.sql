WITH searches AS MATERIALIZED (
    SELECT * FROM search_requests WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF x <> 0]) > 0
), products AS MATERIALIZED (
    SELECT brand, id, gender, price_sale, embedding
    FROM @dated_facts@ JOIN product_embeddings USING (id)
    WHERE is_current AND len(embedding) = 64 AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT s.search_id, p.brand, p.id, round(list_cosine_similarity(s.embedding, p.embedding), 6) + 0 AS score
    FROM searches s JOIN products p
        ON (s.brand IS NULL OR s.brand = p.brand)
       AND (s.gender IS NULL OR list_contains(p.gender, s.gender))
       AND (s.max_price IS NULL OR (p.price_sale > 0 AND p.price_sale <= s.max_price))
)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, brand, id) AS INTEGER) AS place,
       brand, id, score
FROM scored
QUALIFY place <= 10
