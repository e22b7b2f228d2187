-- uses: preferred_fields
SELECT aco_id, performance_year, enrollment_type, submission_id, is_embargoed, file_path,
       max(number) FILTER (field = 'person_years_by1') AS person_years_by1,
       max(number) FILTER (field = 'person_years_by2') AS person_years_by2,
       max(number) FILTER (field = 'person_years_by3') AS person_years_by3,
       max(number) FILTER (field = 'per_capita_expenditures_by1') AS per_capita_expenditures_by1,
       max(number) FILTER (field = 'per_capita_expenditures_by2') AS per_capita_expenditures_by2,
       max(number) FILTER (field = 'per_capita_expenditures_by3') AS per_capita_expenditures_by3,
       max(number) FILTER (field = 'cms_hcc_risk_score_by1') AS cms_hcc_risk_score_by1,
       max(number) FILTER (field = 'cms_hcc_risk_score_by2') AS cms_hcc_risk_score_by2,
       max(number) FILTER (field = 'cms_hcc_risk_score_by3') AS cms_hcc_risk_score_by3,
       max(number) FILTER (field = 'cms_hcc_risk_ratio_by1') AS cms_hcc_risk_ratio_by1,
       max(number) FILTER (field = 'cms_hcc_risk_ratio_by2') AS cms_hcc_risk_ratio_by2,
       max(number) FILTER (field = 'cms_hcc_risk_ratio_by3') AS cms_hcc_risk_ratio_by3,
       max(number) FILTER (field = 'national_regional_trend_factor_by1') AS national_regional_trend_factor_by1,
       max(number) FILTER (field = 'national_regional_trend_factor_by2') AS national_regional_trend_factor_by2,
       max(number) FILTER (field = 'national_regional_trend_factor_by3') AS national_regional_trend_factor_by3,
       max(number) FILTER (field = 'trended_per_capita_expenditures_by1') AS trended_per_capita_expenditures_by1,
       max(number) FILTER (field = 'trended_per_capita_expenditures_by2') AS trended_per_capita_expenditures_by2,
       max(number) FILTER (field = 'trended_per_capita_expenditures_by3') AS trended_per_capita_expenditures_by3,
       max(number) FILTER (field = 'historical_benchmark_before_adjustment_by1') AS historical_benchmark_before_adjustment_by1,
       max(number) FILTER (field = 'historical_benchmark_before_adjustment_by2') AS historical_benchmark_before_adjustment_by2,
       max(number) FILTER (field = 'historical_benchmark_before_adjustment_by3') AS historical_benchmark_before_adjustment_by3,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_by1') AS assigned_beneficiary_proportion_by1,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_by2') AS assigned_beneficiary_proportion_by2,
       max(number) FILTER (field = 'assigned_beneficiary_proportion_by3') AS assigned_beneficiary_proportion_by3,
       max(number) FILTER (field = 'historical_benchmark_before_adjustment') AS historical_benchmark_before_adjustment,
       max(number) FILTER (field = 'adjustment') AS adjustment,
       max(number) FILTER (field = 'historical_benchmark') AS historical_benchmark
FROM preferred_fields WHERE table_code = '1'
GROUP BY ALL
