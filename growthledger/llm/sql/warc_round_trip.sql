WITH page AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        row_number() OVER same_payload AS place, first_value(page_id) OVER same_payload AS original
    FROM pages
    WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * i, 5))::INT] FOR i IN range(32)], ''
    ) AS payload_digest,
    IF(place = 1, 'response', 'revisit') AS record_type, IF(place = 1, NULL, original) AS refers_to
FROM page
