WITH images AS (
    SELECT catalog_name, date_trunc('month', make_timestamp(epoch_us(saved_at)))::DATE AS month, numbers,
           sqrt(list_sum([x * x FOR x IN numbers])) AS norm
    FROM saved
    WHERE image_url IS NOT NULL AND numbers IS NOT NULL
    QUALIFY save_id = max(save_id) OVER (PARTITION BY catalog_name, month, image_url)
),
months AS (
    SELECT catalog_name, month, any_value(n) AS n_images, list(x ORDER BY i) AS mean, sqrt(sum(x * x)) AS cohesion
    FROM (
        SELECT catalog_name, month, i, count(*) AS n, avg(numbers[i] / norm) AS x
        FROM images, range(1, 129) AS positions(i)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT catalog_name, month, n_images, cohesion, lag(month) OVER in_time AS previous_month,
       list_dot_product(mean, lag(mean, 1, mean) OVER in_time)
           / nullif(cohesion * lag(cohesion) OVER in_time, 0) AS cosine_to_previous
FROM months
WINDOW in_time AS (PARTITION BY catalog_name ORDER BY month)
