SELECT category, sum(amount) AS category_revenue
FROM sales
GROUP BY ALL
ORDER BY category_revenue DESC
