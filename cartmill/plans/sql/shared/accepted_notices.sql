SELECT DISTINCT entry_id, order_id, shipped_date, delivery_date, shipping_method,
       coalesce(status, 'in_transit') AS status
FROM incoming_shipments
WHERE order_id IN (SELECT order_id FROM shop_orders)
  AND coalesce(length(shipping_method), 0) <= 50 AND coalesce(length(status), 0) <= 20
