SELECT month, sum(amount) AS total_revenue, count(*) AS line_count FROM sales GROUP BY month
