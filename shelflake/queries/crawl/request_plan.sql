WITH asked AS (
    SELECT DISTINCT r.request_id, r.category AS wanted, s.*
    FROM extract_requests r JOIN storefronts s ON s.brand = lower(r.brand)
    WHERE r.category <> ''
), selected AS (
    SELECT a.*, c.category_id, c.category
    FROM asked a JOIN categories c USING (brand)
    WHERE lower(wanted) = 'all' OR (profile = 'feed' AND lower(wanted) IN (c.category, c.legacy_path))
    UNION ALL
    SELECT *, NULL, wanted FROM asked WHERE lower(wanted) <> 'all' AND profile <> 'feed'
)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY category_id, facet_id) AS INTEGER) AS fetch_pos,
       brand, category, size_label,
       base_url || CASE profile WHEN 'tile' THEN category || '/?sz=200'
                                WHEN 'grid' THEN '/collections' || category ELSE facet_path END AS url
FROM selected LEFT JOIN size_facets USING (category_id)
WHERE profile <> 'feed' OR facet_id IS NOT NULL
