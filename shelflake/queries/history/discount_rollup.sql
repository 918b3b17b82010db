WITH priced AS (
    SELECT dwid, brand AS maker, coalesce(nullif(age_group, ''), 'unknown') AS age, price_sale,
           CASE WHEN price_original > price_sale THEN (price_original - price_sale) / price_original END AS discount
    FROM fact_products
    WHERE price_sale > 0
)
SELECT CASE grouping(maker, age) WHEN 3 THEN 'day' WHEN 1 THEN 'brand' ELSE 'age_group' END AS level,
       dwid, coalesce(maker, '*') AS brand, coalesce(age, '*') AS age_group,
       count(*) AS products, count(discount) AS discounted, avg(discount) AS mean_discount,
       min(price_sale) AS min_price, avg(price_sale) AS mean_price, max(price_sale) AS max_price
FROM priced
GROUP BY dwid, ROLLUP (maker, age)
