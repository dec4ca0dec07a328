WITH RECURSIVE links AS (SELECT * FROM {{co_purchase_edges}} WHERE co_purchase_count >= 3), reached AS (
    -- Only a product below all its neighbours can be the lowest of its cluster.
    (SELECT product_id, product_id AS start_id FROM links GROUP BY product_id HAVING product_id < min(other_product_id))
    UNION
    SELECT other_product_id, start_id FROM reached JOIN links USING (product_id)
)
SELECT product_id, min(start_id) AS cluster_id, count(*) OVER (PARTITION BY min(start_id)) AS cluster_size
FROM reached
GROUP BY product_id
