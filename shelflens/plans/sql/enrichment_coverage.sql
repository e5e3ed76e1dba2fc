SELECT catalog_name,
       count(*) FILTER (state = 'new') AS n_new,
       count(*) FILTER (state = 'gone') AS n_gone,
       count(*) FILTER (state = 'changed') AS n_changed,
       count(*) FILTER (state = 'incomplete') AS n_incomplete,
       count(*) FILTER (state = 'complete') AS n_complete
FROM (
    SELECT coalesce(listed.catalog_name, kept.catalog_name) AS catalog_name,
           CASE WHEN kept.id IS NULL THEN 'new'
                WHEN listed.id IS NULL THEN 'gone'
                WHEN listed.image_url IS DISTINCT FROM kept.image_url THEN 'changed'
                WHEN palette IS NULL OR features IS NULL OR image_labels IS NULL THEN 'incomplete'
                ELSE 'complete' END AS state
    FROM product_images listed FULL JOIN current_rows kept ON listed.id = kept.id
)
GROUP BY ALL
