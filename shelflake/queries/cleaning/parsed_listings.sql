-- Raw listings with their profile, and with prices, genders and extra read strictly.
WITH trimmed AS (
    SELECT r.*, s.profile,
           regexp_replace(price_sale, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS sale_text,
           regexp_replace(price_original, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS original_text,
           coalesce(regexp_full_match(
               gender, '\s*\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*)?\]\s*'), false) AS is_list
    FROM raw_listings r LEFT JOIN storefronts s USING (brand)
)
SELECT *,
       CASE WHEN regexp_full_match(sale_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(sale_text AS DOUBLE)) THEN try_cast(sale_text AS DOUBLE) END AS sale,
       CASE WHEN regexp_full_match(original_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(original_text AS DOUBLE)) THEN try_cast(original_text AS DOUBLE) END AS original,
       CASE WHEN is_list THEN [item[2:-2] FOR item IN regexp_extract_all(lower(gender), '''[^'']*''|"[^"]*"')]
            WHEN regexp_matches(gender, '[^\t-\r\x85\pZ]') THEN [lower(gender)]
            ELSE [] END AS genders,
       CASE WHEN json_valid(extra) THEN extra END AS doc,
       coalesce(id, '') <> '' AS has_id,
       profile IS NOT DISTINCT FROM 'feed' AND regexp_matches(
           concat(title, ' ', subtitle),
           '(?i)sportswear|tshirt|drifit|t-shirt|cap|short|jacket|hoodie|backpack|socks|trousers|bag') AS is_clothing
FROM trimmed
