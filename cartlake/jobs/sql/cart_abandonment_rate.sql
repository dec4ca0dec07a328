SELECT (((20000 * abandoned + total_carts) // (2 * total_carts)) * 0.01)::DECIMAL(5, 2) AS cart_abandonment_pct, *
FROM (
    SELECT count(*) AS total_carts, sum(CASE WHEN NOT converted_to_order THEN 1 ELSE 0 END)::BIGINT AS abandoned
    FROM carts
    WHERE created_at >= TIMESTAMPTZ '2026-01-30 00:00:00Z'
)
