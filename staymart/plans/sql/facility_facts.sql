-- The earliest use per guest, service and calendar day, if guest, service and hotel exist.
SELECT guest_id, service_id, hotel_id, quantity, service_price, service_name, service_type,
       usage_date::DATE AS day,
       strftime(usage_date, '%Y%m%d')::BIGINT AS date_key,
       year(usage_date)::INT AS year,
       total_amount::DECIMAL(12, 2) AS amount
FROM guest_service
JOIN guest USING (guest_id)
JOIN service USING (service_id)
JOIN hotel USING (hotel_id)
WHERE year(usage_date) BETWEEN 2010 AND 2025
QUALIFY row_number() OVER (PARTITION BY guest_id, service_id, usage_date::DATE ORDER BY usage_date) = 1
