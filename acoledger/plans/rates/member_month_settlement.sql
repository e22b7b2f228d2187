-- uses: settlement_risk_ratio, projected_savings_current
SELECT member_month_id, o.aco_id IS NOT NULL AS is_settled, o.submission_id AS settlement_submission_id,
       enrollment_type AS settlement_enrollment_type, risk_score AS settlement_risk_score,
       own_ratio AS settlement_risk_ratio, final_risk_ratio AS settlement_final_risk_ratio,
       o.updated_benchmark::DOUBLE / 12 AS settlement_flat_benchmark_pmpm,
       if(is_settled, c.benchmark / 12, NULL) AS settlement_enrollment_type_benchmark_pmpm
FROM (SELECT *, {year:year_nbr} AS performance_year FROM member_months)
LEFT JOIN (
    SELECT aco_id, person_id, year_month, enrollment_type, risk_score, final_risk_ratio,
           risk_score / nullif(by3_cms_hcc_risk_score, 0) AS own_ratio
    FROM settlement_member_month_risk
    LEFT JOIN settlement_risk_ratio USING (aco_id, performance_year, enrollment_type)
    QUALIFY row_number() OVER (
        PARTITION BY aco_id, person_id, year_month
        ORDER BY mbi_crosswalk_source <> 'direct', bene_mbi_id, enroll_flag DESC, risk_score DESC) = 1
) USING (aco_id, person_id, year_month)
LEFT JOIN (
    FROM settlement_outcome SEMI JOIN projected_savings_current USING (aco_id, performance_year)
) o USING (aco_id, performance_year)
LEFT JOIN settled_cohorts c USING (aco_id, performance_year, enrollment_type)
