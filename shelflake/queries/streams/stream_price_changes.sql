SELECT *, (new_price - old_price) / old_price AS change_rate
FROM (
    SELECT brand, id, dwid, lag(dwid) OVER timeline AS previous_dwid,
           lag(price_sale) OVER timeline AS old_price, price_sale AS new_price
    FROM fact_products
    WHERE price_sale > 0
    WINDOW timeline AS (PARTITION BY brand, id ORDER BY dwid)
)
WHERE new_price <> old_price
