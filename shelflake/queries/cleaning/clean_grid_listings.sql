SELECT brand, snapshot_date, id,
       arg_min(title, row_id) FILTER (title <> '') AS title,
       arg_min(subtitle, row_id) FILTER (subtitle <> '') AS subtitle,
       arg_min(url, row_id) FILTER (url <> '') AS url,
       arg_min(image, row_id) FILTER (image <> '') AS image,
       arg_min(greatest(sale, 0), row_id) AS price_sale,
       arg_min(greatest(original, 0), row_id) AS price_original,
       CASE WHEN list_has_all(flatten(list(genders)), ['male', 'female']) THEN 'unisex'
            ELSE coalesce(array_to_string(list_sort(list_distinct(flatten(list(genders)))), ','), '') END AS gender,
       arg_min(age_group, row_id) FILTER (age_group <> '') AS age_group,
       arg_min(extra, row_id) FILTER (extra <> '') AS extra
FROM @parsed_listings@
WHERE profile = 'grid' AND has_id
GROUP BY brand, snapshot_date, id
