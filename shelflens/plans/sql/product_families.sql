WITH RECURSIVE shown AS (
    SELECT *
    FROM (SELECT DISTINCT product_id, image_url FROM product_images WHERE product_id IS NOT NULL AND image_url != '')
    QUALIFY count(*) OVER (PARTITION BY image_url) < 10
),
reached(product_id, relative) AS (
    SELECT product_id, product_id FROM product_images WHERE product_id IS NOT NULL
    UNION
    SELECT reached.product_id, other.product_id
    FROM reached JOIN shown ON shown.product_id = relative JOIN shown other USING (image_url)
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
