WITH dated AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM sales
    WHERE month IS NOT NULL
), months AS (
    SELECT month,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS buyers,
           count(DISTINCT customer_id) FILTER (month = first_month) AS new_buyers,
           CAST(sum(quantity) AS BIGINT) AS units,
           sum(amount) AS revenue
    FROM dated
    GROUP BY month
)
SELECT this.*,
       this.revenue / this.order_count AS avg_order_value,
       this.revenue / nullif(last_month.revenue, 0) AS month_ratio,
       this.revenue / nullif(last_year.revenue, 0) AS year_ratio
FROM months this
LEFT JOIN months last_month ON last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month = this.month - INTERVAL 12 MONTH
