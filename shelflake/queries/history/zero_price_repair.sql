WITH facts AS @dated_facts@
SELECT bad.brand, bad.id, bad.dwid, good.price_sale AS repaired_price, good.dwid AS source_dwid,
       CAST(bad.seen - good.seen AS INTEGER) AS age_days
FROM (SELECT * FROM facts WHERE price_sale <= 0) bad
ASOF LEFT JOIN (SELECT * FROM facts WHERE price_sale > 0) good
    ON bad.brand = good.brand AND bad.id = good.id AND bad.seen > good.seen
