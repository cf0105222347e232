WITH facts AS (
    SELECT order_id,
           lower(shop_orders.status) AS state,
           count(shipment_id) AS n,
           count(*) FILTER (lower(parcel.status) = 'delivered') AS confirmed,
           bool_or(shipped_date < order_date) AS too_early,
           bool_or(delivery_date < shipped_date) AS reversed
    FROM shop_orders
    LEFT JOIN shop_shipments parcel USING (order_id)
    GROUP BY 1, 2
)
SELECT order_id, 'missing_shipment' AS problem, n AS shipment_count
FROM facts WHERE state IN ('shipped', 'delivered') AND n = 0
UNION ALL
SELECT order_id, 'unexpected_shipment', n
FROM facts WHERE state IN ('pending', 'processing', 'cancelled') AND n > 0
UNION ALL
SELECT order_id, 'delivery_unconfirmed', n
FROM facts WHERE state = 'delivered' AND n > 0 AND confirmed = 0
UNION ALL
SELECT order_id, 'shipped_before_order', n FROM facts WHERE too_early
UNION ALL
SELECT order_id, 'delivered_before_shipped', n FROM facts WHERE reversed
