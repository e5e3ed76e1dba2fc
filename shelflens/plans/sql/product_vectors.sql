SELECT means.*, image_url AS cover_url
FROM product_means means
JOIN own_locations USING (product_id)
JOIN (SELECT image_url, unit FROM stored_units) USING (image_url)
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY round(list_dot_product(unit, vector), 9) DESC, image_url
) = 1
