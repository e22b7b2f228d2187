SELECT person_id, data_source, year_month, enrollment_start_date, enrollment_end_date,
       medicare_status_code, original_reason_entitlement_code, dual_status_code,
       CASE WHEN medicare_status_code IN ('11', '21', '31') THEN 'esrd'
            WHEN medicare_status_code = '20' THEN 'disabled'
            WHEN entitlement IN ('2', '3') THEN 'esrd'
            WHEN entitlement = '1' THEN 'disabled'
            WHEN dual_status_code IN ('01', '02', '04', '08') THEN 'aged_dual'
            WHEN {number:dual_status_code} BETWEEN 0.5 AND 1 THEN 'aged_dual'
            ELSE 'aged_non_dual' END AS enrollment_type
FROM (
    SELECT DISTINCT person_id, data_source, year_month, {compact_day:(year_month || '01')} AS first_day
    FROM member_months
)
JOIN (
    SELECT *, if(medicare_status_code = '10', NULL, original_reason_entitlement_code) AS entitlement
    FROM eligibility_spans
) USING (person_id, data_source)
WHERE enrollment_start_date <= last_day(first_day)
  AND coalesce(enrollment_end_date, first_day) >= first_day
QUALIFY row_number() OVER (
    PARTITION BY person_id, data_source, year_month
    ORDER BY enrollment_start_date DESC, enrollment_end_date DESC,
             medicare_status_code, original_reason_entitlement_code, dual_status_code) = 1
