WITH spend AS (
    SELECT sum(amount) AS value
    FROM sales JOIN shop_customers USING (customer_id) GROUP BY customer_id
), units AS (
    SELECT sum(quantity) AS value
    FROM shop_order_items JOIN shop_products USING (product_id) GROUP BY product_id
)
SELECT 'monthly_revenue' AS report_name, count(*) AS row_count,
       CAST(sum(value) AS DOUBLE) AS measure_total
FROM (SELECT sum(amount) AS value FROM sales GROUP BY month)
UNION ALL
SELECT 'top_customers_by_spend', count(*), sum(value) FROM (FROM spend ORDER BY value DESC LIMIT 10)
UNION ALL
SELECT 'avg_items_per_order', 1, sum(quantity) / count(DISTINCT order_id)
FROM shop_order_items JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'revenue_by_category', count(*), sum(value)
FROM (SELECT sum(amount) AS value FROM sales GROUP BY category)
UNION ALL
SELECT 'best_selling_products', count(*), sum(value) FROM (FROM units ORDER BY value DESC LIMIT 10)
UNION ALL
SELECT 'avg_order_value', 1, sum(amount) / count(DISTINCT order_id) FROM sales
UNION ALL
SELECT 'repeat_customers', count(*), sum(value)
FROM (
    SELECT count(*) AS value
    FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY customer_id HAVING value > 1
)
UNION ALL
SELECT 'product_ratings', count(DISTINCT product_id), nullif(count(*), 0)
FROM shop_reviews JOIN shop_products USING (product_id)
UNION ALL
SELECT 'customer_lifetime_value', count(*), sum(value) FROM spend
