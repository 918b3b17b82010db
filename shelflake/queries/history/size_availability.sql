SELECT dwid, brand, size_label, count(*) AS products, count(*) / any_value(sized_rows) AS share,
       min(price_sale) FILTER (price_sale > 0) AS min_price
FROM (
    SELECT *, unnest(sizes) AS size_label
    FROM (SELECT *, count(*) OVER (PARTITION BY dwid, brand) AS sized_rows FROM @sized_facts@)
)
GROUP BY dwid, brand, size_label
