-- Facility spend per room night of every hotel and year, ranked within year and rating.
-- uses: room_facts, facility_facts
WITH nights AS (
    SELECT hotel_id, year, sum(duration_days)::BIGINT AS room_nights FROM room_facts GROUP BY ALL HAVING room_nights > 0
), spending AS (
    SELECT hotel_id, year, room_nights,
           sum(if(service_type = 'Dining', amount, 0))::DECIMAL(18, 2) AS dining,
           sum(if(service_type = 'Business', amount, 0))::DECIMAL(18, 2) AS business,
           sum(if(service_type = 'Recreation', amount, 0))::DECIMAL(18, 2) AS recreation,
           sum(if(service_type = 'Wellness', amount, 0))::DECIMAL(18, 2) AS wellness
    FROM nights LEFT JOIN facility_facts USING (hotel_id, year) GROUP BY ALL
), rated AS (
    SELECT spending.*, nullif(city, '') AS city, nullif(country, '') AS country, rating,
           (dining + business + recreation + wellness)::DECIMAL(18, 2) AS spend,
           (spend * 100)::BIGINT / (room_nights * 100) AS spend_per_night
    FROM spending JOIN hotel USING (hotel_id)
)
SELECT *, rank() OVER (PARTITION BY year, rating ORDER BY spend_per_night DESC)::INT AS peer_rank,
       count(*) OVER (PARTITION BY year, rating) AS peer_count
FROM rated
