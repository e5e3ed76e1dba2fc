SELECT id, image_url, regexp_matches(image_url, '^https?://') AS is_remote FROM product_images
