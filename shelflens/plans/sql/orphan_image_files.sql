WITH live AS (
    SELECT image_url AS file_path FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC NULLS LAST) = 1 AND NOT deleted
)
SELECT file_path, modified_at, octet_length(content) AS n_bytes,
       EXISTS (SELECT 1 FROM versions WHERE image_url = file_path) AS was_listed
FROM image_files ANTI JOIN live USING (file_path)
