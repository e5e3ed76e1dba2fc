SELECT product_id, swatch_id, swatch_name, count(DISTINCT image_url) AS n_images,
       min(position)::INTEGER AS best_position
FROM own_locations JOIN named_colors USING (image_url)
GROUP BY ALL
