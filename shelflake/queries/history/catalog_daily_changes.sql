WITH facts AS @dated_facts@,
steps AS (
    SELECT *, lag(dwid) OVER (PARTITION BY brand ORDER BY dwid) AS previous_dwid
    FROM (SELECT DISTINCT brand, snapshot_no, dwid FROM facts)
), compared AS (
    SELECT coalesce(n.brand, o.brand) AS brand, coalesce(n.id, o.id) AS id,
           coalesce(n.snapshot_no, o.snapshot_no + 1) AS snapshot_no,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN n.title IS DISTINCT FROM o.title THEN 'title' END,
               CASE WHEN n.subtitle IS DISTINCT FROM o.subtitle THEN 'subtitle' END,
               CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END,
               CASE WHEN n.image IS DISTINCT FROM o.image THEN 'image' END,
               CASE WHEN n.price_sale IS DISTINCT FROM o.price_sale THEN 'price_sale' END,
               CASE WHEN n.price_original IS DISTINCT FROM o.price_original THEN 'price_original' END,
               CASE WHEN n.gender IS DISTINCT FROM o.gender THEN 'gender' END,
               CASE WHEN n.age_group IS DISTINCT FROM o.age_group THEN 'age_group' END,
               CASE WHEN n.extra IS DISTINCT FROM o.extra THEN 'extra' END) AS differing
    FROM facts n FULL JOIN facts o ON n.brand = o.brand AND n.id = o.id AND n.snapshot_no = o.snapshot_no + 1
)
SELECT brand, dwid, id, previous_dwid, change, if(change = 'changed', differing, '') AS changed_fields
FROM compared JOIN steps USING (brand, snapshot_no)
WHERE previous_dwid IS NOT NULL AND (change <> 'changed' OR differing <> '')
