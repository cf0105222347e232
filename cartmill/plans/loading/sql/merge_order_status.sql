WITH notices AS (
    SELECT order_id, lower(coalesce(status, 'in_transit')) AS news FROM incoming_shipments
), moves AS (
    SELECT *, CASE
        WHEN lower(status) IN ('pending', 'processing', 'shipped')
         AND order_id IN (SELECT order_id FROM notices WHERE news = 'delivered') THEN 'delivered'
        WHEN lower(status) IN ('pending', 'processing')
         AND order_id IN (SELECT order_id FROM notices WHERE news = 'in_transit') THEN 'shipped'
    END AS moved_to
    FROM shop_orders
)
SELECT order_id, customer_id, order_date,
       coalesce(moved_to, status) AS status, moved_to IS NOT NULL AS changed
FROM moves
