SELECT CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value FROM sales
