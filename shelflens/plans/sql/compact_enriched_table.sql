SELECT id, image_url, product_id, catalog_name, n_saves, colors AS palette, numbers::FLOAT[] AS features,
       label.score, label.tag
FROM (
    SELECT id, newest.image_url, newest.product_id, newest.catalog_name, count(*) AS n_saves,
           arg_max(saved.colors, saved.save_id) FILTER (same_location) AS colors,
           arg_max(saved.numbers, saved.save_id) FILTER (same_location) AS numbers,
           arg_max(saved.label, saved.save_id) FILTER (same_location) AS label
    FROM current_rows newest JOIN saved USING (id),
         LATERAL (SELECT saved.image_url IS NOT DISTINCT FROM newest.image_url AS same_location)
    GROUP BY ALL
)
