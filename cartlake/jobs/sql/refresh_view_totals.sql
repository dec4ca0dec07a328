SELECT view_date, product_id, 0::BIGINT AS previous_count, view_count, 'inserted' AS outcome FROM {{daily_page_views}}
