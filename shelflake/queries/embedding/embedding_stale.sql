WITH daily AS (
    SELECT * FROM @named_facts@
    QUALIFY row_number() OVER (PARTITION BY id, dwid ORDER BY title DESC NULLS LAST, subtitle DESC NULLS LAST) = 1
), written AS (
    SELECT id, make_timestamp(epoch_us(last_updated)) AS last_updated FROM product_embeddings
)
SELECT id, last_updated,
       arg_max(embed_text, dwid) FILTER (dwid <= strftime(last_updated, '%Y%m%d')) AS embedded_text,
       arg_max(embed_text, dwid) AS current_text, max(dwid) AS current_dwid
FROM daily JOIN written USING (id)
GROUP BY id, last_updated
HAVING embedded_text <> current_text
