-- uses: all_facts
WITH monthly AS (
    SELECT hotel_id, date_trunc('month', day)::DATE AS month_start, sum(amount) AS amount FROM all_facts GROUP BY ALL
), months AS (
    SELECT hotel_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY hotel_id
), series AS (
    SELECT hotel_id, month_start, coalesce(amount, 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(amount) OVER (w ROWS 11 PRECEDING), 0)::DECIMAL(18, 2) AS trailing_revenue,
           coalesce(sum(amount) OVER (w ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), 0)::DECIMAL(18, 2)
               AS previous_trailing_revenue
    FROM months LEFT JOIN monthly USING (hotel_id, month_start)
    WINDOW w AS (PARTITION BY hotel_id ORDER BY month_start)
)
SELECT *, 100 * (trailing_revenue - previous_trailing_revenue)::DOUBLE / nullif(previous_trailing_revenue, 0)
              AS growth_pct
FROM series
