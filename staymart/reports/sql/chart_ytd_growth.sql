-- uses: all_facts
WITH closings AS (
    SELECT year, unnest(range(1, 13))::INT AS through_month FROM (SELECT DISTINCT year FROM all_facts)
), totals AS (
    SELECT c.year, through_month,
           sum(if(f.year = c.year, amount, 0))::DECIMAL(18, 2) AS ytd_revenue,
           sum(if(f.year < c.year, amount, 0))::DECIMAL(18, 2) AS previous_ytd_revenue
    FROM closings c
    LEFT JOIN (SELECT year, month(day) AS month, sum(amount) AS amount FROM all_facts GROUP BY ALL) f
           ON f.year BETWEEN c.year - 1 AND c.year AND f.month <= through_month
    GROUP BY ALL
)
SELECT *, 100 * (ytd_revenue - previous_ytd_revenue)::DOUBLE / nullif(previous_ytd_revenue, 0) AS growth_pct
FROM totals
