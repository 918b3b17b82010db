SELECT row_id, brand, snapshot_date,
       nullif(id, '') AS id, nullif(title, '') AS title, nullif(subtitle, '') AS subtitle,
       nullif(url, '') AS url, nullif(image, '') AS image,
       nullif(price_sale, '') AS price_sale, nullif(price_original, '') AS price_original,
       nullif(gender, '') AS gender, nullif(age_group, '') AS age_group,
       nullif(row_brand, '') AS row_brand, nullif(extra, '') AS extra
FROM raw_listings
