SELECT image_url, to_json(colors)::VARCHAR AS palette FROM stored_images
