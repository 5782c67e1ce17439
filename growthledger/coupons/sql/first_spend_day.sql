-- uses: spend_by_label
SELECT min(used_day) AS first_day FROM spend_by_label
