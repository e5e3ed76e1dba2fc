WITH counted AS (
    SELECT id, updated_at, deleted, CASE WHEN NOT deleted THEN image_url END AS image_url
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
),
turns AS (
    SELECT * FROM counted
    WINDOW in_time AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER in_time OR image_url IS DISTINCT FROM lag(image_url) OVER in_time
)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, image_url
FROM turns
QUALIFY NOT deleted
