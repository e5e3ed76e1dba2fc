SELECT class_id, tag, count(*) AS n_images FROM rescored_images GROUP BY ALL
