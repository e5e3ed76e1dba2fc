SELECT file_name, class_id, line_no, uid, synset_line_no, label, coalesce(n, 0) AS n_images
FROM labeled_classes
LEFT JOIN (SELECT label.tag, count(*) AS n FROM stored_images GROUP BY ALL) ON label = tag
