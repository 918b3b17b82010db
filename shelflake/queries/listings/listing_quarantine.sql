SELECT * FROM (
    SELECT row_id,
           unnest([CASE WHEN NOT has_id THEN 'missing_id' END,
                   CASE WHEN sale IS NULL OR original IS NULL THEN 'price_not_numeric' END,
                   CASE WHEN sale < 0 OR original < 0 THEN 'price_negative' END,
                   CASE WHEN NOT is_list THEN 'gender_not_list' END,
                   CASE WHEN extra <> '' AND doc IS NULL THEN 'extra_not_json' END]) AS reason,
           brand, snapshot_date, id
    FROM @parsed_listings@
)
WHERE reason IS NOT NULL
