WITH totals AS (
    SELECT order_id, sum(amount) AS total FROM sales GROUP BY order_id
), cells AS (
    SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
           lower(status) AS status,
           count(*) AS order_count,
           coalesce(sum(total), 0) AS revenue
    FROM shop_orders
    LEFT JOIN totals USING (order_id)
    GROUP BY 1, 2
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share FROM cells
