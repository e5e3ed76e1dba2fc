WITH requests AS (
    SELECT *,
           CASE WHEN contains(image_url, '://') THEN lower(regexp_extract(image_url, '://([^/?#:]*)', 1)) END AS host,
           (SELECT attempt FROM downloads WHERE downloads.image_url = once.image_url) AS succeeded_at,
           row_number() OVER (PARTITION BY image_url ORDER BY attempt) = 1 AS is_first,
           (SELECT count(*) FROM product_images WHERE product_images.image_url = once.image_url) AS n_listings
    FROM (SELECT DISTINCT * FROM image_replies) once
)
SELECT host,
       count(*) FILTER (is_first) AS n_urls,
       count(*) AS n_requests,
       count(*) FILTER (status IS NULL) AS n_unanswered,
       count(*) FILTER (is_first AND succeeded_at IS NULL) AS n_failed_urls,
       count(*) FILTER (is_first AND succeeded_at > 1) AS n_recovered_urls,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms,
       coalesce(sum(n_listings) FILTER (is_first AND succeeded_at IS NULL), 0)::BIGINT AS n_broken_listings
FROM requests
GROUP BY host
