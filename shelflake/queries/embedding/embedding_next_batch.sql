SELECT CAST(row_number() OVER (ORDER BY id, title NULLS LAST, subtitle NULLS LAST) AS INTEGER) AS batch_pos, *
FROM (SELECT DISTINCT id, title, subtitle, embed_text FROM @named_facts@ ANTI JOIN product_embeddings USING (id))
QUALIFY batch_pos <= 500
