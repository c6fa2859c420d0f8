WITH city_days AS (
    SELECT sale_dt, city, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales JOIN stores USING (store_id)
    GROUP BY ALL
), histories AS (
    SELECT d.city, d.sale_dt, d.revenue, count(*) AS history_days, list(h.revenue ORDER BY h.revenue) AS history
    FROM city_days d JOIN city_days h ON h.city = d.city AND d.sale_dt - h.sale_dt BETWEEN 1 AND 28
    WHERE d.revenue IS NOT NULL AND h.revenue IS NOT NULL
    GROUP BY ALL
)
SELECT city, sale_dt, revenue, history_days,
       (history[(history_days + 1) // 2] + history[history_days // 2 + 1]) * 0.5 AS usual_revenue,
       CASE WHEN revenue > usual_revenue THEN 'spike' ELSE 'drop' END AS direction
FROM histories
WHERE history_days >= 14 AND usual_revenue > 0 AND (revenue > 2 * usual_revenue OR 2 * revenue < usual_revenue)
