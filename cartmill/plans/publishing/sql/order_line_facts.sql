SELECT order_id, product_id, customer_id, first_name || ' ' || last_name AS customer_name,
       order_date, month, status, category, quantity, price, amount AS line_amount
FROM sales
LEFT JOIN shop_customers USING (customer_id)
