SELECT customer_id, first_name || ' ' || last_name AS customer_name, sum(amount) AS lifetime_value
FROM sales
JOIN shop_customers USING (customer_id)
GROUP BY ALL
ORDER BY lifetime_value DESC
