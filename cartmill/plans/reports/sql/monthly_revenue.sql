SELECT month, sum(amount) AS total_revenue FROM sales GROUP BY ALL ORDER BY month NULLS LAST
