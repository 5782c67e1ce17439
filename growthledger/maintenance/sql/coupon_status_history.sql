WITH states AS (
    SELECT identifier, NULL AS change_id, NULL AS changed_at, true AS present, status FROM issued_coupon
    UNION SELECT identifier, change_id, changed_at, change_kind <> 'DELETE', status FROM issued_coupon_change
), islands AS (
    SELECT *, row_number() OVER life AS place, lead(changed_at) OVER life AS ended_at,
           place - row_number() OVER (PARTITION BY identifier, present, status ORDER BY change_id NULLS FIRST) AS island
    FROM states
    WINDOW life AS (PARTITION BY identifier ORDER BY change_id NULLS FIRST)
)
SELECT identifier, row_number() OVER (PARTITION BY identifier ORDER BY min(place))::INT AS version, status,
       first(changed_at ORDER BY place) AS valid_from, last(ended_at ORDER BY place) AS valid_to
FROM islands WHERE present GROUP BY identifier, status, island
