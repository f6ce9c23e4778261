-- uses: facility_facts
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY service_name) AS guests
    FROM (SELECT DISTINCT guest_id, service_name FROM facility_facts WHERE service_name <> '')
)
SELECT a.service_name AS name_a, b.service_name AS name_b, a.guests AS guests_a, b.guests AS guests_b,
       count(*) AS guests_both, count(*) * (SELECT count(DISTINCT guest_id) FROM used) / (a.guests * b.guests) AS lift
FROM used a JOIN used b ON a.guest_id = b.guest_id AND a.service_name < b.service_name
GROUP BY 1, 2, 3, 4
