WITH saved_json AS (
    SELECT *,
           CASE WHEN json_valid(palette) AND regexp_full_match(palette, '[\[\],0-9\s]*')
                THEN try_cast(palette::JSON AS INTEGER[][]) END AS any_colors,
           CASE WHEN json_valid(features) AND regexp_full_match(features, '\s*\[[-+.,0-9eE\s]*\]\s*')
                THEN try_cast(features::JSON AS DOUBLE[]) END AS any_numbers,
           CASE WHEN json_valid(image_labels) THEN image_labels::JSON END AS any_label
    FROM enriched_images
),
saved AS (
    SELECT * EXCLUDE (any_colors, any_numbers, any_label),
           nullif(lower(trim(category_name, ' ')), '') AS category,
           CASE WHEN len([c FOR c IN any_colors IF len(c) != 3 OR list_max(c) > 255]) = 0
                THEN any_colors END AS colors,
           CASE WHEN len(any_numbers) = 128 AND len([x FOR x IN any_numbers IF isfinite(x)]) = 128
                     AND len([x FOR x IN any_numbers IF x != 0]) > 0
                THEN any_numbers END AS numbers,
           CASE WHEN json_type(any_label, '$.tag') = 'VARCHAR'
                     AND try_cast(any_label ->> '$.score' AS DOUBLE) BETWEEN 0 AND 1
                THEN {score: (any_label ->> '$.score')::DOUBLE, tag: (any_label ->> '$.tag')} END AS label
    FROM saved_json
),
current_rows AS (
    SELECT * FROM saved QUALIFY save_id = max(save_id) OVER (PARTITION BY id)
),
stored_images AS (
    SELECT * FROM saved WHERE image_url IS NOT NULL QUALIFY save_id = max(save_id) OVER (PARTITION BY image_url)
),
stored_units AS (
    SELECT *, [x / norm FOR x IN numbers] AS unit
    FROM (SELECT *, sqrt(list_sum([x * x FOR x IN numbers])) AS norm FROM stored_images WHERE numbers IS NOT NULL)
),
own_locations AS (
    SELECT *
    FROM (SELECT DISTINCT product_id, image_url FROM current_rows WHERE product_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY image_url) < 10
),
product_means AS (
    SELECT product_id, catalog_name, category, n_images, vector
    FROM (
        SELECT product_id, any_value(n) AS n_images, list(mean ORDER BY i) AS vector
        FROM (
            SELECT own.product_id, i, count(*) AS n, avg(unit[i]) AS mean
            FROM own_locations own JOIN stored_units USING (image_url), range(1, 129) AS positions(i)
            GROUP BY ALL
        )
        GROUP BY ALL
    )
    JOIN (
        SELECT product_id, catalog_name, category
        FROM current_rows QUALIFY save_id = max(save_id) OVER (PARTITION BY product_id)
    ) USING (product_id)
),
stored_colors AS (
    SELECT image_url, position, swatch_id, swatch_name,
           ((color[1] - red) ** 2 + (color[2] - green) ** 2 + (color[3] - blue) ** 2)::INTEGER AS distance
    FROM (SELECT image_url, unnest(colors) AS color, generate_subscripts(colors, 1) AS position FROM stored_images),
         color_swatches
),
named_colors AS (
    SELECT * FROM stored_colors
    QUALIFY row_number() OVER (PARTITION BY image_url, position ORDER BY distance, swatch_id) = 1
),
versions AS (
    SELECT id, image_url, updated_at, NULL AS change_id, false AS deleted FROM product_images
    UNION
    SELECT id, image_url, updated_at, change_id, op = 'delete' FROM catalog_changes
),
downloads AS (
    SELECT image_url, attempt, status, coalesce(body, ''::BLOB) AS content
    FROM image_replies
    WHERE attempt BETWEEN 1 AND 3 AND status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY image_url ORDER BY attempt) = 1
),
synset_entries AS (
    SELECT line_no, fields[1] AS uid, fields[2] AS label
    FROM (SELECT line_no, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields FROM synset_lines)
    WHERE len(fields) > 1 AND fields[1] != ''
),
class_map_fields AS (
    SELECT file_name, line_no, trim(line_text, ' ' || chr(9) || chr(13)) AS field FROM class_map_lines
),
class_entries AS (
    SELECT uids.file_name, uids.line_no,
           try_cast(regexp_extract(classes.field, '^target_class:\s*([-+]?\d+)$', 1) AS INTEGER) AS class_id,
           regexp_extract_all(uids.field, '"([^"]*)"', 1)[1] AS uid
    FROM (SELECT * FROM class_map_fields WHERE starts_with(field, 'target_class_string:')) uids
    ASOF LEFT JOIN (SELECT * FROM class_map_fields WHERE starts_with(field, 'target_class:')) classes
        ON uids.file_name = classes.file_name AND uids.line_no > classes.line_no
),
labeled_classes AS (
    SELECT file_name, class_id, classes.line_no, classes.uid, synsets.line_no AS synset_line_no, label
    FROM (
        SELECT * FROM class_entries WHERE class_id IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, class_id)
    ) classes
    LEFT JOIN (SELECT * FROM synset_entries QUALIFY line_no = max(line_no) OVER (PARTITION BY uid)) synsets USING (uid)
),
rescored_images AS (
    SELECT image_url, old_tag, best.class_id, score, coalesce(label, '') AS tag
    FROM (
        SELECT image_url, old_tag, arg_max(unit_no, (z, unit_no)) AS class_id, exp(max(z)) / sum(exp(z)) AS score
        FROM (
            SELECT image_url, label.tag AS old_tag, unit_no,
                   bias + array_inner_product(numbers::DOUBLE[128], weights::DOUBLE[128]) AS z
            FROM stored_units, (SELECT * FROM model_units WHERE model_name = 'base' AND layer = 'scores')
        )
        GROUP BY ALL
    ) best
    LEFT JOIN labeled_classes ON best.class_id = labeled_classes.class_id AND file_name = 'class_map.pbtxt'
)
