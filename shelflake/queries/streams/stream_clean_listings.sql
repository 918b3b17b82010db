SELECT brand, snapshot_date, id, row_id AS first_row_id, count(*) OVER product AS listings,
       if(profile = 'tile', coalesce(sale, 0), greatest(sale, 0)) AS price_sale,
       CASE WHEN original > 0 THEN original WHEN profile = 'grid' THEN 0
            WHEN profile = 'tile' THEN coalesce(sale, 0) ELSE greatest(sale, 0) END AS price_original
FROM @parsed_listings@
WHERE profile IS NOT NULL AND has_id AND NOT is_clothing
WINDOW product AS (PARTITION BY brand, snapshot_date, id)
QUALIFY row_id = min(row_id) OVER product
