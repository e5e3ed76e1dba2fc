SELECT image_url, class_id, score, tag, old_tag, old_tag IS DISTINCT FROM tag AS changed FROM rescored_images
