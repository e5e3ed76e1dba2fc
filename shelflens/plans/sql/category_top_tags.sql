SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY n_images DESC, tag)::INTEGER AS rank,
       tag, n_images, mean_score,
       n_images / sum(n_images) OVER (PARTITION BY category) AS share,
       share / (sum(n_images) OVER (PARTITION BY tag) / sum(n_images) OVER ()) AS lift
FROM (
    SELECT category, label.tag, count(*) AS n_images, avg(label.score) AS mean_score
    FROM stored_images
    WHERE category IS NOT NULL AND label.tag != ''
    GROUP BY ALL
)
QUALIFY rank <= 10
