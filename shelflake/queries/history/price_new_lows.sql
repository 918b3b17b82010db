WITH priced AS (SELECT * FROM @dated_facts@ WHERE price_sale > 0)
SELECT n.brand, n.id, n.dwid, n.price_sale, min(o.price_sale) AS prior_low, count(*) AS prior_days,
       (prior_low - n.price_sale) / prior_low AS drop_rate
FROM priced n JOIN priced o ON n.brand = o.brand AND n.id = o.id AND n.seen - o.seen BETWEEN 1 AND 14
GROUP BY n.brand, n.id, n.dwid, n.price_sale
HAVING n.price_sale < prior_low
