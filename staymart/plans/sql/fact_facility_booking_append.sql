-- Every run that could load a use; per guest, service and day the earlier run's earliest use counts.
WITH services AS (
    SELECT service_id, hotel_id, service_price, snapshot_date AS run
    FROM service_snapshot WHERE snapshot_date = DATE '2024-12-31'
    UNION ALL SELECT service_id, hotel_id, service_price, DATE '2025-08-31' FROM service
)
SELECT guest_id, service_id, strftime(usage_date, '%Y%m%d')::BIGINT AS date_key, hotel_id, quantity,
       service_price AS unit_price, total_amount::DECIMAL(12, 2) AS amount, run AS loaded_on
FROM guest_service JOIN services USING (service_id)
WHERE year(usage_date) BETWEEN 2010 AND 2025
  AND (year(run) = 2025 OR year(entered_at) < 2025)
  AND (guest_id IN (SELECT guest_id FROM guest_snapshot WHERE snapshot_date = DATE '2024-12-31')
       OR year(run) = 2025 AND guest_id IN (SELECT guest_id FROM guest))
  AND (hotel_id IN (SELECT hotel_id FROM hotel_snapshot WHERE snapshot_date = DATE '2024-12-31')
       OR year(run) = 2025 AND hotel_id IN (SELECT hotel_id FROM hotel))
QUALIFY row_number() OVER (PARTITION BY guest_id, service_id, usage_date::DATE ORDER BY run, usage_date) = 1
