WITH kept_users AS (SELECT user_id::VARCHAR FROM shop_users WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00Z'),
     kept_products AS (SELECT product_id::VARCHAR FROM products WHERE stock_quantity > 0)
SELECT label, source_key, target_key, line_count
FROM {{build_purchase_graph}}
WHERE (label NOT IN ('User', 'PURCHASED') OR source_key IN (FROM kept_users))
  AND (label NOT IN ('Product', 'BELONGS_TO') OR source_key IN (FROM kept_products))
  AND (label <> 'PURCHASED' OR target_key IN (FROM kept_products))
