-- Fact rows with their date, and the number of their day among the brand's snapshots.
SELECT *, make_date(year, month, day) AS seen,
       dense_rank() OVER (PARTITION BY brand ORDER BY dwid) AS snapshot_no,
       dwid = max(dwid) OVER (PARTITION BY brand) AS is_current
FROM fact_products
