SELECT product_id, 'page_views:' || product_id AS counter_key, view_count FROM {{product_popularity}}
