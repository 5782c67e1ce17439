-- uses: issuance, record
WITH labelled AS (
    SELECT *, CASE WHEN EXISTS (FROM record r WHERE r.identifier = i.identifier AND issue_kind = 'MANUAL') THEN 'manual'
                   WHEN benefit >= 3000 THEN 'premium' ELSE 'standard' END AS label
    FROM issuance i WHERE benefit IS NULL OR benefit <= 20000
), daily AS (
    SELECT issued_day, label, count(*)::DOUBLE AS issued_count,
           (count(*) FILTER (status = 'AVAILABLE'))::DOUBLE AS available_count,
           (count(*) FILTER (status = 'USED'))::DOUBLE AS used_count,
           used_count / issued_count AS use_rate,
           count(DISTINCT user_identifier) FILTER (status = 'USED')
               / greatest(count(DISTINCT user_identifier), 1) AS user_rate
    FROM labelled GROUP BY issued_day, label
)
UNPIVOT daily ON COLUMNS(* EXCLUDE (issued_day, label)) INTO NAME metric VALUE value
