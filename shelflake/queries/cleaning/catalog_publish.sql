WITH cleaned AS (
    SELECT * FROM @clean_tile_listings@
    UNION ALL BY NAME
    SELECT * FROM @clean_feed_listings@
    UNION ALL BY NAME
    SELECT * FROM @clean_grid_listings@
    QUALIFY bool_and(extra IS NULL OR json_valid(extra)) OVER (PARTITION BY brand, snapshot_date)
)
SELECT strftime(snapshot_date, '%Y%m%d') AS dwid, brand, id,
       coalesce(title, '') AS title, coalesce(subtitle, '') AS subtitle, gender, price_sale, price_original,
       CASE WHEN id IN (SELECT id FROM product_embeddings) THEN 'existing' ELSE 'new' END AS embedding_state
FROM cleaned
WINDOW whole_day AS (PARTITION BY snapshot_date)
QUALIFY least(
    count(nullif(title, '')) OVER whole_day, count(subtitle) OVER whole_day, count(url) OVER whole_day,
    count(image) OVER whole_day, count(age_group) OVER whole_day, count(coalesce(extra, category)) OVER whole_day
) > 0
