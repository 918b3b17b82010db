WITH named AS (
    SELECT row_id, brand, profile, subtitle AS own_subtitle,
           CASE WHEN profile = 'grid' THEN
                    CASE WHEN json_type(doc, '$.category_path') = 'VARCHAR' THEN doc ->> '$.category_path' END
                WHEN json_type(doc, '$.category') = 'VARCHAR'
                THEN if(profile = 'tile', '/', '') || (doc ->> '$.category') END AS category
    FROM @parsed_listings@
    WHERE profile IS NOT NULL
)
SELECT row_id, brand, category, category_id IS NOT NULL AS known,
       coalesce(array_to_string(gender, ','), '') AS gender,
       coalesce(age_group, '') AS age_group,
       CASE profile WHEN 'feed' THEN own_subtitle WHEN 'tile' THEN subtitle ELSE coalesce(subtitle, '') END AS subtitle
FROM named LEFT JOIN categories USING (brand, category)
