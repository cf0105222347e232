WITH entries AS (
    SELECT DISTINCT entry_id, CAST(received_at AS DATE) AS load_day FROM incoming_orders
), numbered AS (
    SELECT entry_id,
           (SELECT coalesce(max(order_id), 0) FROM shop_orders)
               + row_number() OVER (ORDER BY load_day, entry_id) AS new_id
    FROM entries
    JOIN accepted_orders USING (entry_id)
)
SELECT load_day,
       count(new_id) AS orders_added,
       count(*) - count(new_id) AS orders_rejected,
       min(new_id) AS first_order_id,
       max(new_id) AS last_order_id
FROM entries
LEFT JOIN numbered USING (entry_id)
GROUP BY load_day
