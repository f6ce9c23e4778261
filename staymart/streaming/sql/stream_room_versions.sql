-- uses: room_versions
SELECT * FROM room_versions
