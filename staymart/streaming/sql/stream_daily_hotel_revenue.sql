SELECT hotel_id, business_day, count(room) AS checkins, coalesce(sum(room), 0)::DECIMAL(18, 2) AS room_revenue,
       count(facility) AS uses, coalesce(sum(facility), 0)::DECIMAL(18, 2) AS facility_revenue
FROM (
    SELECT hotel_id, checkin_date::DATE AS business_day, duration_days * price AS room, NULL AS facility
    FROM (SELECT DISTINCT * FROM booking_detail) JOIN room USING (room_id)
    UNION ALL
    SELECT hotel_id, usage_date::DATE, NULL, total_amount
    FROM (SELECT DISTINCT * FROM guest_service) JOIN service USING (service_id)
)
GROUP BY ALL
