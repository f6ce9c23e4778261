-- uses: peer_ranking
SELECT hotel_id, year, city, country, rating, room_nights, dining, business, recreation, wellness,
       spend_per_night, peer_rank, peer_count
FROM peer_ranking WHERE year = (SELECT max(year) FROM facility_facts)
