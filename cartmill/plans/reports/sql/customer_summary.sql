WITH ordered AS (
    SELECT customer_id, count(*) AS order_count,
           min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM shop_orders
    GROUP BY customer_id
), spent AS (
    SELECT customer_id, sum(amount) AS total_spent FROM sales GROUP BY customer_id
), favourite AS (
    SELECT customer_id, category AS top_category
    FROM sales
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
), rated AS (
    SELECT customer_id, count(*) AS review_count FROM shop_reviews GROUP BY customer_id
)
SELECT customer_id,
       coalesce(order_count, 0) AS order_count,
       first_order_at,
       last_order_at,
       coalesce(total_spent, 0) AS total_spent,
       top_category,
       coalesce(review_count, 0) AS review_count
FROM shop_customers
LEFT JOIN ordered USING (customer_id)
LEFT JOIN spent USING (customer_id)
LEFT JOIN favourite USING (customer_id)
LEFT JOIN rated USING (customer_id)
