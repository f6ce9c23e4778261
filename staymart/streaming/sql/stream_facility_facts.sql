-- uses: fact_facility_booking
SELECT * FROM fact_facility_booking
