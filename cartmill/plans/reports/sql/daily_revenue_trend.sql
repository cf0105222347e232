WITH sold AS (
    SELECT CAST(order_date AS DATE) AS order_day, sum(amount) AS revenue FROM sales GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE)
               AS order_day
    FROM sold
), days AS (
    SELECT order_day, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sold USING (order_day)
), weeks AS (
    SELECT *, CAST(sum(revenue) OVER week * 100 AS HUGEINT) AS cents, count(*) OVER week AS n
    FROM days
    WINDOW week AS (ORDER BY order_day ROWS 6 PRECEDING)
)
SELECT order_day,
       revenue,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01 AS DECIMAL(38, 2)) AS avg_7_days,
       sum(revenue) OVER (ORDER BY order_day) AS running_revenue
FROM weeks
