WITH centers AS (
    SELECT category AS center_category, list(x ORDER BY i) AS center, sqrt(sum(x * x)) AS center_norm
    FROM (
        SELECT category, i, avg(unit[i]) AS x
        FROM stored_units, range(1, 129) AS positions(i)
        WHERE category IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
cosines AS (
    SELECT image_url, category, center_category,
           coalesce(list_dot_product(unit, center) / nullif(center_norm, 0), 0) AS cosine
    FROM stored_units, centers
)
SELECT image_url, own.category, own.cosine AS own_cosine, rival.center_category AS better_category,
       rival.cosine AS better_cosine
FROM (SELECT * FROM cosines WHERE category = center_category) own
JOIN (
    SELECT * FROM cosines WHERE category != center_category
    QUALIFY row_number() OVER (PARTITION BY image_url ORDER BY round(cosine, 9) DESC, center_category) = 1
) rival USING (image_url)
WHERE rival.cosine - own.cosine > 0.1
