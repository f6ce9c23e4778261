-- uses: all_facts
WITH years AS (
    SELECT year, sum(room_amount)::DECIMAL(18, 2) AS room_revenue,
           sum(facility_amount)::DECIMAL(18, 2) AS facility_revenue, sum(amount)::DECIMAL(18, 2) AS total_revenue,
           lag(sum(amount), 1, 0) OVER (ORDER BY year)::DECIMAL(18, 2) AS previous_revenue
    FROM all_facts GROUP BY year
)
SELECT *, 100 * (total_revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0) AS growth_pct FROM years
