WITH parcel_days AS (
    SELECT lower(shipping_method) AS carrier,
           unnest(range(
               CAST(shipped_date AS DATE),
               least(CAST(delivery_date AS DATE), CAST(max(shipped_date) OVER () AS DATE) + 1),
               INTERVAL 1 DAY
           )) AS day
    FROM shop_shipments
    WHERE shipped_date IS NOT NULL
)
SELECT carrier, CAST(day AS DATE) AS transit_day, count(*) AS parcels FROM parcel_days GROUP BY ALL
