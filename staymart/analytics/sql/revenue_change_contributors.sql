-- uses: all_facts
WITH members AS (
    SELECT year, 'hotel' AS dimension, hotel_id::VARCHAR AS name, amount FROM all_facts
    UNION ALL SELECT year, 'guest_country', upper(country), amount FROM all_facts JOIN guest USING (guest_id)
    UNION ALL SELECT year, 'room_type', room_type, amount FROM room_facts
    UNION ALL SELECT year, 'facility_type', service_type, amount FROM facility_facts
), changes AS (
    SELECT y::INT AS year, dimension, coalesce(nullif(name, ''), 'Unknown') AS member,
           sum(if(m.year = y, amount, 0))::DECIMAL(18, 2) AS revenue,
           sum(if(m.year < y, amount, 0))::DECIMAL(18, 2) AS previous_revenue,
           (revenue - previous_revenue)::DECIMAL(18, 2) AS revenue_change
    FROM range(2011, 2026) AS years(y) JOIN members m ON m.year BETWEEN y - 1 AND y
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY year, dimension ORDER BY abs(revenue_change) DESC)::INT AS change_rank
FROM changes WHERE revenue_change <> 0 QUALIFY change_rank <= 5
