SELECT entry_id,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + row_number() OVER (ORDER BY entry_id) AS order_id,
       customer_id,
       coalesce(order_date, received_at) AS order_date,
       coalesce(status, 'pending') AS status
FROM (SELECT DISTINCT * FROM incoming_orders)
WHERE customer_id IN (SELECT customer_id FROM shop_customers) AND coalesce(length(status), 0) <= 20
