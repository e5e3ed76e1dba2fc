WITH shares AS (
    SELECT *, n_images / sum(n_images) OVER (PARTITION BY category, month) AS share
    FROM (
        SELECT category, date_trunc('month', make_timestamp(epoch_us(updated_at)))::DATE AS month, swatch_id,
               count(*) AS n_images
        FROM named_colors JOIN stored_images USING (image_url)
        WHERE position = 1
        GROUP BY ALL
    )
)
SELECT *,
       (
           SELECT sum(CASE WHEN earlier.swatch_id = shares.swatch_id THEN earlier.share ELSE 0 END)
           FROM shares earlier
           WHERE earlier.category IS NOT DISTINCT FROM shares.category
             AND earlier.month + INTERVAL 1 MONTH = shares.month
       ) AS previous_share
FROM shares
