-- uses: benchmark_aco_quarter, member_month_settlement
SELECT m.* EXCLUDE (plan_name, year_nbr), s.* EXCLUDE (member_month_id),
       is_assigned, enrollment_type, enrollment_type_source, risk_score, risk_score_source,
       by3_risk_score AS by3_enrollment_type_risk_score, own_ratio AS risk_ratio,
       mean_projected_updated_benchmark_pmpm AS flat_benchmark_pmpm,
       monthly_rate AS enrollment_type_benchmark_pmpm,
       monthly_rate * own_ratio AS risk_adjusted_benchmark_pmpm, cap_factor,
       monthly_rate * own_ratio * cap_factor AS risk_adjusted_benchmark_pmpm_capped,
       medical_paid - flat_benchmark_pmpm AS variance_to_flat,
       medical_paid - monthly_rate AS variance_to_enrollment_type,
       medical_paid - monthly_rate * own_ratio AS variance_to_risk_adjusted,
       medical_paid - risk_adjusted_benchmark_pmpm_capped AS variance_to_risk_adjusted_capped,
       q.aco_id IS NOT NULL AS has_benchmark, q.period AS benchmark_period,
       quarter_num AS benchmark_quarter_num, q.benchmark_submission_id, quarterly_submission_id,
       is_agreement_defaulted
FROM (SELECT *, {year:year_nbr} AS performance_year FROM member_months) m
JOIN member_month_risk USING (aco_id, person_id, data_source, year_month)
JOIN member_month_settlement s USING (member_month_id)
LEFT JOIN (FROM benchmark_aco_quarter WHERE is_current_projection) q USING (aco_id, performance_year)
LEFT JOIN quarter_cohorts USING (aco_id, performance_year, period, enrollment_type),
LATERAL (SELECT risk_score / nullif(by3_risk_score, 0) AS own_ratio)
