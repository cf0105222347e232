SELECT customer_id, first_name || ' ' || last_name AS customer_name, sum(amount) AS total_spent
FROM sales
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
LIMIT 10
