SELECT order_id, order_date, status
FROM shop_orders
WHERE order_id IN (SELECT order_id FROM incoming_shipments)
   OR (SELECT count(order_id) FROM incoming_shipments) = 0
