SELECT (i - 1)::INTEGER AS dimension, count(*) AS n_images, count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean_value,
       stddev_pop(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest(numbers) AS x, generate_subscripts(numbers, 1) AS i FROM stored_images)
GROUP BY i
