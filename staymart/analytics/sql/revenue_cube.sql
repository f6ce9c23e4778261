-- uses: all_facts
SELECT grouping(year, country, revenue_kind)::INT AS total_level, year, country, revenue_kind, count(*) AS facts,
       sum(amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT guest_id) AS guests
FROM all_facts JOIN (SELECT hotel_id, nullif(country, '') AS country FROM hotel) USING (hotel_id)
GROUP BY CUBE (year, country, revenue_kind) HAVING facts > 0
