-- Without the surrogate key, whose assignment is open.
SELECT service_id AS facility_id, nullif(service_name, '') AS facility_name, nullif(service_type, '') AS facility_type
FROM service
