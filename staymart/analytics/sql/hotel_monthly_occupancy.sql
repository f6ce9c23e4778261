-- uses: room_facts
WITH nights AS (
    SELECT hotel_id, room_id, price, day + unnest(range(duration_days))::INT AS night FROM room_facts
), months AS (
    SELECT hotel_id, date_trunc('month', night)::DATE AS month_start, count(*) AS sold_nights,
           count(DISTINCT (room_id, night)) AS occupied_nights,
           any_value(rooms * day(last_day(night))) AS available_nights, sum(price)::DECIMAL(18, 2) AS revenue
    FROM nights JOIN (SELECT hotel_id, count(*) AS rooms FROM room GROUP BY ALL) USING (hotel_id)
    GROUP BY ALL
)
SELECT *, 100 * occupied_nights / available_nights AS occupancy_pct, revenue::DOUBLE / sold_nights AS avg_rate,
       revenue::DOUBLE / available_nights AS revenue_per_available_night
FROM months
