SELECT catalog_name, swatch_id,
       row_number() OVER (PARTITION BY catalog_name, swatch_id ORDER BY distance, image_url)::INTEGER AS rank,
       image_url, distance
FROM stored_colors JOIN stored_images USING (image_url)
WHERE position = 1
QUALIFY rank <= 20
