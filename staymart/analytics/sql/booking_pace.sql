-- uses: room_facts
WITH readings AS (
    SELECT *, payment_date < date_trunc('quarter', day)::DATE - days_before AS is_paid
    FROM (SELECT *, unnest([0, 7, 30, 90, 180]) AS days_before FROM room_facts)
), pace AS (
    SELECT year, quarter, days_before, count(*) FILTER (is_paid) AS paid_stays,
           sum(if(is_paid, amount, 0))::DECIMAL(18, 2) AS paid_revenue, sum(amount)::DECIMAL(18, 2) AS final_revenue
    FROM readings GROUP BY ALL
)
SELECT p.*, 100 * p.paid_revenue::DOUBLE / nullif(p.final_revenue, 0) AS paid_pct,
       earlier.paid_revenue AS last_year_paid_revenue
FROM pace p
LEFT JOIN pace earlier
       ON earlier.year = p.year - 1 AND earlier.quarter = p.quarter AND earlier.days_before = p.days_before
