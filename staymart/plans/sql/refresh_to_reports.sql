-- uses: fact_booking_room_append, fact_facility_booking_append, dim_hotel_merge, dim_facility_merge
WITH facts AS (
    SELECT *, strptime(date_key::TEXT, '%Y%m%d')::DATE AS day, (date_key // 10000)::INT AS year
    FROM (SELECT * FROM fact_booking_room_append
          UNION ALL BY NAME
          SELECT * FROM fact_facility_booking_append JOIN dim_facility_merge ON facility_id = service_id)
), years AS (
    SELECT year, sum(amount) AS revenue, lag(sum(amount)) OVER (ORDER BY year) AS previous FROM facts GROUP BY year
), quarters AS (
    SELECT year, quarter(day)::INT AS quarter, sum(amount) AS revenue, avg(day - payment_date) AS avg_lead_days
    FROM facts JOIN booking USING (booking_id) WHERE payment_date < day GROUP BY ALL
), hotels AS (
    SELECT year, hotel_id, rating, sum(duration_days) AS nights,
           sum(if(facility_type IN ('Dining', 'Business', 'Recreation', 'Wellness'), amount, 0)) AS revenue
    FROM facts JOIN dim_hotel_merge USING (hotel_id)
    WHERE year = (SELECT max(date_key) // 10000 FROM fact_facility_booking_append)
    GROUP BY ALL HAVING nights > 0
), reports AS (
    SELECT 'annual' AS report, * FROM years
    UNION ALL BY NAME
    SELECT 'quarterly' AS report, *, lag(revenue) OVER (PARTITION BY quarter ORDER BY year) AS previous,
           rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS place
    FROM quarters
    UNION ALL BY NAME
    SELECT 'ancillary' AS report, *, rank() OVER (PARTITION BY rating ORDER BY spend_per_night DESC) AS place
    FROM (SELECT *, (revenue * 100)::BIGINT / (nights * 100) AS spend_per_night FROM hotels)
)
SELECT report, year, quarter, hotel_id, rating, revenue::DECIMAL(18, 2) AS revenue,
       100 * (revenue - previous)::DOUBLE / nullif(previous, 0) AS growth_pct,
       avg_lead_days, spend_per_night, place::INT AS place
FROM reports
