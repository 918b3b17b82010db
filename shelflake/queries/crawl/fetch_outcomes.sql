WITH planned AS (
    SELECT DISTINCT brand, profile,
           unnest((SELECT list(DISTINCT crawl_date) FROM responses)) AS crawl_date,
           base_url || CASE profile WHEN 'tile' THEN category || '/?sz=200'
                                    WHEN 'grid' THEN '/collections' || category ELSE facet_path END AS url
    FROM storefronts JOIN categories USING (brand) LEFT JOIN size_facets USING (category_id)
    WHERE profile <> 'feed' OR facet_id IS NOT NULL
), tried AS (
    SELECT brand, profile, crawl_date, url, count(response_id) AS attempts,
           first(status ORDER BY response_id DESC) AS status
    FROM planned LEFT JOIN responses USING (brand, crawl_date, url)
    GROUP BY ALL
)
SELECT brand, crawl_date, url, attempts, status,
       CASE WHEN attempts = 0 THEN 'missing'
            WHEN status IS NULL THEN 'timeout'
            WHEN (profile = 'tile' AND status >= 400) OR (profile = 'grid' AND status <> 200) THEN 'failed'
            ELSE 'usable' END AS outcome
FROM tried
