WITH buyers AS (
    SELECT customer_id,
           max(order_date) AS last_order_at,
           count(DISTINCT order_id) AS order_count,
           sum(amount) AS total_spent,
           count(*) OVER () AS n
    FROM sales
    JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // n AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n AS INT) AS monetary_score
FROM buyers
