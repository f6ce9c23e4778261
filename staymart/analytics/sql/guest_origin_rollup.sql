-- uses: all_facts
SELECT (3 - grouping(country) - grouping(state) - grouping(region))::INT AS depth, country, state, region,
       count(DISTINCT guest_id) AS guests, sum(room_amount)::DECIMAL(18, 2) AS room_revenue,
       sum(facility_amount)::DECIMAL(18, 2) AS facility_revenue
FROM all_facts
JOIN (SELECT guest_id, coalesce(upper(nullif(country, '')), 'N/A') AS country,
             coalesce(upper(nullif(state, '')), 'N/A') AS state, coalesce(nullif(region, ''), 'N/A') AS region
      FROM guest) USING (guest_id)
GROUP BY ROLLUP (country, state, region) HAVING guests > 0
