WITH named AS (
    SELECT row_id, brand, id, coalesce(
               CASE WHEN json_type(doc, '$.category_path') = 'VARCHAR' THEN nullif(doc ->> '$.category_path', '') END,
               CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN nullif(doc ->> '$.category', '') END) AS category
    FROM @parsed_listings@
    WHERE has_id
), used AS (
    SELECT *, count(DISTINCT category) OVER product AS categories, min(row_id) OVER product AS first_row_id
    FROM named
    WHERE category IS NOT NULL
    WINDOW product AS (PARTITION BY brand, id)
)
SELECT brand, category, count(*) AS listings, count(DISTINCT id) AS products,
       count(DISTINCT id) FILTER (categories = 1) AS exclusive_products,
       count(*) FILTER (row_id = first_row_id) AS first_products
FROM used
GROUP BY brand, category
