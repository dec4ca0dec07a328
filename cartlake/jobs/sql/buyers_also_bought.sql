WITH paths AS (
    SELECT a.product_id AS bought_product_id, b.product_id, count(*) AS buyer_count
    FROM {{_purchases}} a JOIN {{_purchases}} b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT bought_product_id,
       (row_number() OVER (PARTITION BY bought_product_id ORDER BY buyer_count DESC, product_id))::INT AS place,
       product_id, product_name, buyer_count
FROM paths JOIN products USING (product_id)
QUALIFY place <= 3
