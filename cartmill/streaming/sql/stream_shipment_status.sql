SELECT order_id, count(*) OVER (PARTITION BY order_id) AS notice_count, * EXCLUDE (order_id)
FROM accepted_notices
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id DESC) = 1
