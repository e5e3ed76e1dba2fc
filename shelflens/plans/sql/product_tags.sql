SELECT product_id, keyword, count(DISTINCT image_url) AS n_images, max(score) AS best_score,
       row_number() OVER (PARTITION BY product_id ORDER BY n_images DESC, best_score DESC, keyword)::INTEGER AS rank
FROM (
    SELECT own.product_id, image_url, label.score, lower(trim(unnest(string_split(label.tag, ',')), ' ')) AS keyword
    FROM own_locations own JOIN stored_images USING (image_url)
)
WHERE keyword != ''
GROUP BY product_id, keyword
