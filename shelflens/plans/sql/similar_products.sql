SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(cosine, 9) DESC, similar_product_id)::INTEGER AS rank,
       similar_product_id, cosine
FROM (
    SELECT a.product_id, b.product_id AS similar_product_id, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM product_means a
    JOIN product_means b
        ON a.catalog_name = b.catalog_name AND a.category IS NOT DISTINCT FROM b.category
        AND a.product_id != b.product_id
    WHERE list_dot_product(a.vector, a.vector) > 0 AND list_dot_product(b.vector, b.vector) > 0
)
QUALIFY rank <= 10
