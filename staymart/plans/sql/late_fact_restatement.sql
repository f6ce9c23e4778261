-- uses: fact_booking_room_append, fact_facility_booking_append
WITH facts AS (
    SELECT revenue_kind, amount, year(loaded_on) = 2025 AS is_added,
           (date_key // 10000)::INT AS year, ((date_key // 100 % 100 + 2) // 3)::INT AS quarter
    FROM (SELECT 'room' AS revenue_kind, date_key, amount, loaded_on FROM fact_booking_room_append
          UNION ALL SELECT 'facility', date_key, amount, loaded_on FROM fact_facility_booking_append)
)
SELECT revenue_kind, year, quarter,
       sum(if(is_added, 0, amount))::DECIMAL(18, 2) AS amount_before,
       count(*) FILTER (is_added) AS facts_added,
       sum(if(is_added, amount, 0))::DECIMAL(18, 2) AS amount_added,
       sum(amount)::DECIMAL(18, 2) AS amount_after,
       year <= 2024 AND bool_or(is_added) AS is_restated
FROM facts GROUP BY revenue_kind, year, quarter
