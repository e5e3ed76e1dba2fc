SELECT image_url, sha256(content) AS sha256, octet_length(content) AS n_bytes,
       count(*) OVER (PARTITION BY content) AS n_locations,
       min(image_url) OVER (PARTITION BY content) AS canonical_url
FROM (
    SELECT image_url, content FROM downloads WHERE regexp_matches(image_url, '^https?://')
    UNION ALL
    SELECT file_path, content FROM image_files WHERE NOT regexp_matches(file_path, '^https?://')
)
SEMI JOIN product_images USING (image_url)
WHERE octet_length(content) > 0
QUALIFY n_locations > 1
