-- uses: peer_ranking
SELECT p.hotel_id, p.year, p.rating, p.room_nights, p.spend, p.spend_per_night, p.peer_rank, p.peer_count,
       earlier.peer_rank - p.peer_rank AS places_gained
FROM peer_ranking p LEFT JOIN peer_ranking earlier ON earlier.hotel_id = p.hotel_id AND earlier.year = p.year - 1
