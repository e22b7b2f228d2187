-- uses: id_to_person
SELECT aco_id, {year:year_text} AS performance_year, delivery_id, bene_mbi_id, person_id,
       mbi_crosswalk_source, printf('%04d%02d', performance_year, month_number) AS year_month,
       enroll_flag, {flag_cohort:enroll_flag} AS enrollment_type, risk_score,
       [dem_esrd_score, dem_dis_score, dem_agdu_score, dem_agnd_score][enroll_flag]
           AS demographic_risk_score
FROM (
    SELECT * RENAME (performance_year AS year_text),
           unnest(range(1, 13)) AS month_number,
           unnest(list_value(*COLUMNS('^enrollflag'))) AS enroll_flag,
           unnest(list_value(*COLUMNS('^bene_rsk_r_scre'))) AS risk_score
    FROM settlement_population
) LEFT JOIN id_to_person USING (bene_mbi_id)
WHERE is_latest_delivery AND bene_mbi_id IS NOT NULL AND enroll_flag BETWEEN 1 AND 4
