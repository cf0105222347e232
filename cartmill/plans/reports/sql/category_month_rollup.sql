SELECT ['month_category', 'month', 'category', 'total'][grouping(month, category) + 1] AS level,
       month,
       category,
       sum(amount) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM sales
GROUP BY CUBE (month, category)
HAVING count(*) > 0
