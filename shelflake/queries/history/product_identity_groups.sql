WITH RECURSIVE marks AS (
    SELECT brand, id, 'url' AS field, url AS mark FROM fact_products
    UNION
    SELECT brand, id, 'image', image FROM fact_products
), links AS (
    SELECT DISTINCT brand, a.id, b.id AS other
    FROM marks a JOIN marks b USING (brand, field, mark)
    WHERE mark NOT IN ('', 'no_image.png')
), reached AS (
    SELECT brand, id, id AS origin FROM marks
    UNION
    SELECT brand, other, origin FROM reached JOIN links USING (brand, id)
)
SELECT brand, id, min(origin) AS group_id, count(*) AS group_size, min(first_seen) AS group_first_seen
FROM reached JOIN (
    SELECT brand, id AS origin, min(make_date(year, month, day)) AS first_seen FROM fact_products GROUP BY ALL
) USING (brand, origin)
GROUP BY brand, id
