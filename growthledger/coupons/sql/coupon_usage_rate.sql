-- uses: labelled_record
WITH holdings AS (
    SELECT *, if(user_identifier IS NULL, NULL,
                 (user_identifier, coupon_identifier, min_order_amount, benefit, issue_kind)) AS holding
    FROM labelled_record
    WHERE label <> 'outlier' AND got_date IS NOT NULL
), daily AS (
    SELECT issued_day, label, count(*) AS issued, count(*) FILTER (status = 'AVAILABLE') AS available,
           count(*) FILTER (status = 'USED') AS used,
           count(DISTINCT holding) FILTER (status = 'USED') / greatest(count(DISTINCT holding), 1) AS user_share
    FROM holdings GROUP BY ALL
)
PIVOT daily ON label IN ('manual', 'premium', 'standard')
USING max(issued) AS issued_count, max(available) AS available_count, max(used) AS used_count,
      max(round_even(user_share * 1000, 0) / 1000) AS user_rate,
      max(round_even(used / issued * 1000, 0) / 1000) AS use_rate
GROUP BY issued_day
