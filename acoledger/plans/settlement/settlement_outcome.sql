-- uses: settlement_savings_losses
SELECT t2.*, t3.* EXCLUDE (aco_id, performance_year),
       (SELECT count(DISTINCT v.file_path) FROM settlement_values v
        WHERE v.aco_id = t2.aco_id AND v.performance_year IS NOT DISTINCT FROM t2.performance_year
       ) AS settlement_delivery_count
FROM (
    PIVOT (FROM preferred_fields WHERE table_code IN ('2', '3'))
    ON field IN (
        'historical_benchmark_esrd', 'historical_benchmark_disabled',
        'historical_benchmark_aged_dual', 'historical_benchmark_aged_non_dual',
        'by3_cms_hcc_risk_score_esrd', 'by3_cms_hcc_risk_score_disabled',
        'by3_cms_hcc_risk_score_aged_dual', 'by3_cms_hcc_risk_score_aged_non_dual',
        'py_cms_hcc_risk_score_esrd', 'py_cms_hcc_risk_score_disabled',
        'py_cms_hcc_risk_score_aged_dual', 'py_cms_hcc_risk_score_aged_non_dual',
        'capped_risk_ratio_esrd', 'capped_risk_ratio_disabled', 'capped_risk_ratio_aged_dual',
        'capped_risk_ratio_aged_non_dual', 'risk_adjusted_historical_benchmark_esrd',
        'risk_adjusted_historical_benchmark_disabled',
        'risk_adjusted_historical_benchmark_aged_dual',
        'risk_adjusted_historical_benchmark_aged_non_dual', 'national_regional_update_factor_esrd',
        'national_regional_update_factor_disabled', 'national_regional_update_factor_aged_dual',
        'national_regional_update_factor_aged_non_dual', 'three_way_update_factor_esrd',
        'three_way_update_factor_disabled', 'three_way_update_factor_aged_dual',
        'three_way_update_factor_aged_non_dual', 'updated_benchmark_esrd',
        'updated_benchmark_disabled', 'updated_benchmark_aged_dual',
        'updated_benchmark_aged_non_dual', 'updated_benchmark_beneficiary_proportion_esrd',
        'updated_benchmark_beneficiary_proportion_disabled',
        'updated_benchmark_beneficiary_proportion_aged_dual',
        'updated_benchmark_beneficiary_proportion_aged_non_dual', 'historical_benchmark',
        'updated_benchmark')
    USING max(number)
    GROUP BY aco_id, performance_year, submission_id, is_embargoed, file_path, file_date
) t2
LEFT JOIN settlement_savings_losses t3
    ON t3.aco_id = t2.aco_id AND t3.performance_year IS NOT DISTINCT FROM t2.performance_year
