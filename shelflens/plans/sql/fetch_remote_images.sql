SELECT image_url,
       content IS NOT NULL AS fetched,
       coalesce(attempt, 3) AS attempts,
       coalesce(status, last_status) AS status,
       octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM (SELECT DISTINCT image_url FROM product_images WHERE regexp_matches(image_url, '^https?://'))
LEFT JOIN downloads USING (image_url)
LEFT JOIN (
    SELECT image_url, arg_max(status, attempt) AS last_status
    FROM image_replies
    WHERE attempt BETWEEN 1 AND 3 AND status IS NOT NULL
    GROUP BY ALL
) USING (image_url)
