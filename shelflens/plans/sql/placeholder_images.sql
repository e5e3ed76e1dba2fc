WITH placeholders AS (
    SELECT image_url FROM product_images WHERE image_url IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT product_id) >= 10
),
with_own AS (
    SELECT DISTINCT product_id, true AS has_own
    FROM product_images ANTI JOIN placeholders USING (image_url)
    WHERE image_url IS NOT NULL
)
SELECT image_url, count(*) AS n_listings, count(DISTINCT product_id) AS n_products,
       count(DISTINCT catalog_name) AS n_catalogs,
       count(DISTINCT product_id) FILTER (has_own IS NULL) AS n_products_without_own
FROM product_images JOIN placeholders USING (image_url) LEFT JOIN with_own USING (product_id)
GROUP BY ALL
