SELECT brand, snapshot_date, id,
       trim(regexp_replace(regexp_replace(coalesce(title, ''), '[\t-\r\x85\pZ]+', ' ', 'g'),
                           '(?i)^ ?(men''s|women''s|kids?|kid''s) ', '')) AS title,
       nullif(subtitle, '') AS subtitle,
       nullif(url, '') AS url,
       coalesce(nullif(image, ''), 'no_image.png') AS image,
       coalesce(sale, 0) AS price_sale,
       CASE WHEN original > 0 THEN original ELSE coalesce(sale, 0) END AS price_original,
       coalesce(array_to_string(genders, ','), '') AS gender,
       nullif(age_group, '') AS age_group,
       regexp_replace(coalesce(doc ->> '$.category', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
       coalesce(array_to_string(
           [size FOR size IN (doc ->> '$.sizes[*]') IF regexp_full_match(size, '([6-9]|10|11)(\.5)?|12|13')],
           ','), '') AS sizes
FROM @parsed_listings@
WHERE profile = 'tile' AND has_id
QUALIFY row_number() OVER (PARTITION BY brand, snapshot_date, id ORDER BY row_id) = 1
