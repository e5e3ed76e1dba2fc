WITH images AS (
    SELECT image_url, catalog_name, category, colors FROM stored_images WHERE len(colors) > 0
),
pairs AS (
    SELECT a.image_url, b.image_url AS match_url,
           [list_min([(x[1] - y[1]) ** 2 + (x[2] - y[2]) ** 2 + (x[3] - y[3]) ** 2 FOR y IN b.colors])
            FOR x IN a.colors] AS gaps
    FROM images a JOIN images b ON a.catalog_name = b.catalog_name AND a.category != b.category
)
SELECT image_url, row_number() OVER (PARTITION BY image_url ORDER BY distance, match_url)::INTEGER AS rank,
       match_url, distance
FROM (
    SELECT forth.image_url, forth.match_url,
           list_sum(forth.gaps || back.gaps) / len(forth.gaps || back.gaps) AS distance
    FROM pairs forth JOIN pairs back ON forth.image_url = back.match_url AND forth.match_url = back.image_url
)
QUALIFY rank <= 3
