-- Without the surrogate key, whose assignment is open.
-- uses: dim_facility_initial
WITH stored AS (
    SELECT service_id AS facility_id, nullif(service_name, '') AS facility_name,
           nullif(service_type, '') AS facility_type
    FROM service_snapshot WHERE snapshot_date = DATE '2024-12-31'
), updated AS (
    SELECT i.* FROM dim_facility_initial i JOIN stored s USING (facility_id)
    WHERE s.facility_name <> i.facility_name OR s.facility_type <> i.facility_type
)
SELECT *, 'update' AS action FROM updated
UNION ALL SELECT *, 'keep' FROM stored ANTI JOIN updated USING (facility_id)
UNION ALL SELECT *, 'insert' FROM dim_facility_initial ANTI JOIN stored USING (facility_id)
