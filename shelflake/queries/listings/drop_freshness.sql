WITH expected AS (
    SELECT brand, CAST(unnest((SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
                               FROM raw_listings)) AS DATE) AS snapshot_date
    FROM (SELECT brand FROM raw_listings UNION SELECT brand FROM storefronts)
)
SELECT brand, snapshot_date, count(row_id) AS listings,
       count(*) FILTER (CAST(make_timestamp(epoch_us(landed_at)) AS DATE) > snapshot_date) AS late_listings,
       make_timestamp(min(epoch_us(landed_at))) AS first_landed,
       make_timestamp(max(epoch_us(landed_at))) AS last_landed,
       CASE WHEN listings = 0 THEN 'missing' WHEN late_listings = 0 THEN 'on_time'
            WHEN late_listings = listings THEN 'late' ELSE 'partly_late' END AS state
FROM expected LEFT JOIN raw_listings USING (brand, snapshot_date)
GROUP BY brand, snapshot_date
