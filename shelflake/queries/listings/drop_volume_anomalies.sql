WITH drops AS (
    SELECT brand, snapshot_date, count(DISTINCT nullif(id, '')) AS products FROM raw_listings GROUP BY ALL
), compared AS (
    SELECT *, (SELECT CASE WHEN count(*) >= 3 THEN median(e.products) END
               FROM drops e
               WHERE e.brand = d.brand AND d.snapshot_date - e.snapshot_date BETWEEN 1 AND 7) AS baseline
    FROM drops d
)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN products < baseline / 2 THEN 'thin' ELSE 'normal' END AS state
FROM compared
