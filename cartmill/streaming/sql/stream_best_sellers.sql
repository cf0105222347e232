WITH totals AS (
    SELECT CAST(received_at AS DATE) AS sales_day, product_id, name,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM (SELECT DISTINCT * FROM incoming_order_items)
    JOIN shop_products USING (product_id)
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT sales_day,
       CAST(row_number() OVER (PARTITION BY sales_day ORDER BY units DESC, product_id) AS INT)
           AS place,
       product_id, name, units
FROM totals
QUALIFY place <= 10
