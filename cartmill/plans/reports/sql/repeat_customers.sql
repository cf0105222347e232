SELECT customer_id, first_name || ' ' || last_name AS customer_name, count(*) AS orders_count
FROM shop_orders
JOIN shop_customers USING (customer_id)
GROUP BY ALL
HAVING count(*) > 1
ORDER BY orders_count DESC
