WITH delivered AS (
    SELECT lower(shipping_method) AS carrier,
           CAST(date_trunc('month', shipped_date) AS TIMESTAMP) AS month,
           date_diff('microsecond', shipped_date, delivery_date) / 86400e6 AS transit,
           date_diff('microsecond', order_date, shipped_date) / 86400e6 AS handling
    FROM shop_shipments parcel
    LEFT JOIN shop_orders USING (order_id)
    WHERE lower(parcel.status) = 'delivered' AND delivery_date >= shipped_date
), ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY carrier, month ORDER BY transit) AS up_to,
           count(*) OVER (PARTITION BY carrier, month) AS n
    FROM delivered
)
SELECT carrier,
       month,
       count(*) AS shipment_count,
       avg(transit) AS avg_transit_days,
       min(transit) FILTER (2 * up_to >= n) AS median_transit_days,
       min(transit) FILTER (10 * up_to >= 9 * n) AS p90_transit_days,
       count(*) FILTER (transit > 7) AS over_7_days,
       avg(handling) AS avg_handling_days
FROM ranked
GROUP BY carrier, month
