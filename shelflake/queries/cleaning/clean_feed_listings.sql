SELECT brand, snapshot_date, id,
       nullif(title, '') AS title,
       nullif(subtitle, '') AS subtitle,
       nullif(url, '') AS url,
       nullif(image, '') AS image,
       greatest(sale, 0) AS price_sale,
       CASE WHEN original > 0 THEN original ELSE greatest(sale, 0) END AS price_original,
       CASE WHEN list_sort(list_distinct(genders)) = ['female', 'male'] THEN 'unisex'
            ELSE coalesce(array_to_string(genders, ','), '') END AS gender,
       nullif(age_group, '') AS age_group,
       coalesce(doc ->> '$.category', '') AS category,
       coalesce(array_to_string([size FOR size IN (doc ->> '$.sizes[*]') IF size IS NOT NULL], ','), '') AS sizes
FROM @parsed_listings@
WHERE profile = 'feed' AND has_id AND NOT is_clothing
QUALIFY row_number() OVER (PARTITION BY brand, snapshot_date, id ORDER BY row_id) = 1
