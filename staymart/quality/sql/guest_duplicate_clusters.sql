-- The transitive closure of all links.
WITH RECURSIVE contacts AS (
    SELECT guest_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM guest WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT guest_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM guest WHERE regexp_matches(phone, '[1-9]')
), links AS (
    SELECT DISTINCT a.guest_id AS near, b.guest_id AS far FROM contacts a JOIN contacts b USING (kind, contact)
), reach AS (
    SELECT guest_id, guest_id AS other FROM guest
    UNION SELECT guest_id, far FROM reach JOIN links ON near = other
)
SELECT guest_id, min(other) AS master_guest_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reach GROUP BY guest_id
