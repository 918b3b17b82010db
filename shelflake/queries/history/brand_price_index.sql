WITH facts AS @dated_facts@,
links AS (
    SELECT n.brand, n.dwid, count(o.id) AS matched, coalesce(geomean(n.price_sale / o.price_sale), 1) AS price_ratio
    FROM facts n LEFT JOIN facts o
        ON n.brand = o.brand AND n.id = o.id AND n.snapshot_no = o.snapshot_no + 1
       AND n.price_sale > 0 AND o.price_sale > 0
    GROUP BY n.brand, n.dwid
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY brand ORDER BY dwid) AS price_index FROM links
