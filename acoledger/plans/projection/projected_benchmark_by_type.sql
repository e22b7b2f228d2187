-- uses: benchmark_inputs, settlement_outcome, settled_cohorts
SELECT i.*, quarter_num, is_latest_benchmark_submission, enrollment_type_label, enrollment_type_sort,
       national_current_expenditure_per_capita / nullif(national_base_expenditure_per_capita, 0)
           AS national_expenditure_update_factor,
       regional_current_expenditure_per_capita / nullif(regional_base_expenditure_per_capita, 0)
           AS regional_expenditure_update_factor,
       national_weight * national_expenditure_update_factor
           + regional_weight * regional_expenditure_update_factor
           AS national_regional_blended_update_factor,
       (2 * national_regional_blended_update_factor + accountable_care_prospective_trend) / 3
           AS three_way_blended_update_factor,
       historical_benchmark_expenditure * three_way_blended_update_factor
           AS projected_updated_benchmark_expenditure,
       projected_updated_benchmark_expenditure IS NOT NULL AS is_calculable,
       i.person_years / nullif(total_person_years, 0) AS enrollment_proportion,
       quarterly_submission_id, annual_expenditure_benchmark_year, annual_expenditure_submission_id,
       acpt_performance_year_label, is_agreement_defaulted,
       o.aco_id IS NOT NULL AS is_settled, o.submission_id AS settlement_submission_id,
       c.benchmark AS settlement_updated_benchmark, c.proportion AS settlement_beneficiary_proportion,
       c.spending AS settlement_per_capita_expenditure
FROM benchmark_inputs i
JOIN benchmark_pairings USING (aco_id, performance_year, period, benchmark_submission_id)
JOIN cohort_names USING (enrollment_type)
LEFT JOIN settlement_outcome o USING (aco_id, performance_year)
LEFT JOIN settled_cohorts c USING (aco_id, performance_year, enrollment_type)
