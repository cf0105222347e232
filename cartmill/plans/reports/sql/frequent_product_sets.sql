WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS n FROM shop_order_items
), occurrences AS (
    SELECT order_id, [product_id] AS members FROM shop_order_items
    UNION ALL
    SELECT line.order_id, list_append(members, product_id)
    FROM occurrences
    JOIN shop_order_items line ON line.order_id = occurrences.order_id AND product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id)
        >= (SELECT greatest(10, n / 5000) FROM baskets)
)
SELECT array_to_string(members, ',') AS product_set,
       CAST(len(members) AS INT) AS set_size,
       count(*) AS order_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(members) > 1
GROUP BY members
