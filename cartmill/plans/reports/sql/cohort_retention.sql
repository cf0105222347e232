WITH members AS (
    SELECT customer_id,
           CAST(date_trunc('month', min(order_date)) AS TIMESTAMP) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS members
    FROM shop_orders
    JOIN shop_customers USING (customer_id)
    GROUP BY customer_id
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       any_value(members) AS cohort_size,
       active_customers / cohort_size AS retention
FROM shop_orders
JOIN members USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
