WITH texts AS (
    SELECT brand, snapshot_date, id, row_id,
           [coalesce(field, '') FOR field IN
               [title, subtitle, url, image, price_sale, price_original, gender, age_group, extra]] AS fields
    FROM raw_listings
    WHERE id <> ''
)
SELECT brand, snapshot_date, id, count(*) AS listings, count(DISTINCT fields) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT fields[1]) > 1 THEN 'title' END,
           CASE WHEN count(DISTINCT fields[2]) > 1 THEN 'subtitle' END,
           CASE WHEN count(DISTINCT fields[3]) > 1 THEN 'url' END,
           CASE WHEN count(DISTINCT fields[4]) > 1 THEN 'image' END,
           CASE WHEN count(DISTINCT fields[5]) > 1 THEN 'price_sale' END,
           CASE WHEN count(DISTINCT fields[6]) > 1 THEN 'price_original' END,
           CASE WHEN count(DISTINCT fields[7]) > 1 THEN 'gender' END,
           CASE WHEN count(DISTINCT fields[8]) > 1 THEN 'age_group' END,
           CASE WHEN count(DISTINCT fields[9]) > 1 THEN 'extra' END) AS conflicting_fields,
       min(row_id) AS first_row_id
FROM texts
GROUP BY brand, snapshot_date, id
HAVING count(*) > 1
