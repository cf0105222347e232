WITH due AS (
    SELECT order_id, customer_id, order_date, order_date + INTERVAL 72 HOUR AS deadline
    FROM shop_orders
    WHERE lower(status) IS DISTINCT FROM 'cancelled'
)
SELECT *
FROM due
WHERE deadline <= TIMESTAMP '2026-01-01' AND NOT EXISTS (
    FROM shop_shipments parcel
    WHERE parcel.order_id = due.order_id AND shipped_date BETWEEN order_date AND deadline
)
