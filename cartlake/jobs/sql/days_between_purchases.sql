WITH gaps AS (
    SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap
    FROM (SELECT *, (order_date AT TIME ZONE 'UTC')::DATE AS day FROM shop_orders)
    WHERE status <> 'cancelled' AND order_date IS NOT NULL
)
SELECT user_id, username, count(gap) AS gap_count,
       (((20 * sum(gap) + count(gap)) // (2 * count(gap)))::BIGINT * 0.1)::DECIMAL(12, 1) AS avg_days_between_purchases
FROM shop_users LEFT JOIN gaps USING (user_id)
GROUP BY ALL
