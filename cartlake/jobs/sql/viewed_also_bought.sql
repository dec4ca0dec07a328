WITH paths AS (
    SELECT a.product_id AS viewed_product_id, b.product_id, count(*) AS strength
    FROM {{_known_views}} a JOIN {{_purchases}} b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT viewed_product_id,
       (row_number() OVER (PARTITION BY viewed_product_id ORDER BY strength DESC, product_id))::INT AS place,
       product_id, product_name, strength
FROM paths JOIN products USING (product_id)
QUALIFY place <= 5
