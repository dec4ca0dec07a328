-- Each product's latest accepted change.
SELECT * FROM {{_accepted_changes}} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC) = 1
