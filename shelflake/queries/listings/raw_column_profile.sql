SELECT brand, snapshot_date, field, count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, '[\t-\r\x85\pZ]*')) AS blank_count,
       count(DISTINCT text) AS distinct_count,
       CAST(max(length(text)) AS INTEGER) AS max_length
FROM raw_listings UNPIVOT INCLUDE NULLS (text FOR field IN (
    id, title, subtitle, url, image, price_sale, price_original, gender, age_group, row_brand, extra))
GROUP BY brand, snapshot_date, field
