SELECT brand, snapshot_date, count(*) AS row_count,
       count(*) FILTER (NOT has_id) AS missing_id,
       count(*) FILTER ((sale >= 0 AND original >= 0) IS NOT TRUE) AS bad_price,
       count(*) FILTER (NOT is_list) AS bad_gender,
       count(*) FILTER (extra <> '' AND doc IS NULL) AS bad_extra,
       missing_id + bad_price + bad_gender + bad_extra = 0 AS passed
FROM @parsed_listings@
GROUP BY brand, snapshot_date
