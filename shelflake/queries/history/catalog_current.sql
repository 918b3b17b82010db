SELECT brand, id, title, subtitle, url, image, price_sale, price_original,
       min(seen) OVER product AS first_seen, seen AS last_seen, count(*) OVER product AS days_seen,
       is_current AS active,
       min(price_sale) FILTER (price_sale > 0) OVER product AS lowest_price
FROM @dated_facts@
WINDOW product AS (PARTITION BY brand, id)
QUALIFY dwid = max(dwid) OVER product
