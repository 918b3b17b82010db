WITH offers AS (
    SELECT brand, id, title, price_sale, price_original, (price_original - price_sale) / price_original AS discount,
           unnest(CASE WHEN len(list_distinct(gender)) > 0 THEN list_distinct(gender) ELSE ['unknown'] END) AS gender
    FROM @dated_facts@
    WHERE is_current AND price_sale > 0 AND price_original > price_sale
)
SELECT brand, gender,
       CAST(row_number() OVER (PARTITION BY brand, gender ORDER BY round(discount, 9) DESC, id) AS INTEGER) AS place,
       id, title, price_sale, price_original, discount
FROM offers
QUALIFY place <= 10
