SELECT brand, id, min(snapshot_date) OVER product AS first_seen, snapshot_date AS last_seen,
       count(*) OVER product AS listings, row_id, title, url, sale AS price_sale
FROM @parsed_listings@
WHERE has_id
WINDOW product AS (PARTITION BY brand, id)
QUALIFY row_number() OVER (PARTITION BY brand, id ORDER BY snapshot_date DESC, row_id) = 1
