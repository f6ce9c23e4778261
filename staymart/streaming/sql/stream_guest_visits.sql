WITH marked AS (
    SELECT *, usage_date > lag(usage_date) OVER (PARTITION BY guest_id, hotel_id ORDER BY usage_date)
                           + INTERVAL 48 HOURS AS opens
    FROM (SELECT DISTINCT * FROM guest_service) JOIN service USING (service_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY guest_id, hotel_id ORDER BY usage_date) AS visit FROM marked
)
SELECT guest_id, hotel_id, min(usage_date) AS first_use, max(usage_date) AS last_use, count(*) AS uses,
       sum(total_amount)::DECIMAL(18, 2) AS amount
FROM numbered GROUP BY guest_id, hotel_id, visit
