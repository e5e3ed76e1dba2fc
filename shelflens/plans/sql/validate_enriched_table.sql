SELECT save_id, column_name, id,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN NOT json_valid(text) THEN 'not_json'
            WHEN regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN 'not_json'
            ELSE 'bad_value' END AS problem
FROM (
    SELECT save_id, id, 'palette' AS column_name, palette AS text FROM saved WHERE colors IS NULL
    UNION ALL
    SELECT save_id, id, 'features', features FROM saved WHERE numbers IS NULL
    UNION ALL
    SELECT save_id, id, 'image_labels', image_labels FROM saved WHERE label IS NULL
)
