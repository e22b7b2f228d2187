-- uses: benchmark_pairings, expenditures_regional, benchmark_acpt
SELECT aco_id, performance_year, period, benchmark_submission_id, cohort AS enrollment_type,
       (SELECT value_numeric::DOUBLE FROM expenditures_annual
        WHERE aco_id = p.aco_id AND file_path = annual_file_path AND enrollment_type = cohort
          AND metric = 'total_expenditures_per_capita' AND column_variant = 'national_assignable_ffs'
        ORDER BY column_label NOT ILIKE '%12-month%', column_label, value_numeric DESC NULLS LAST
        LIMIT 1) AS national_base_expenditure_per_capita,
       (SELECT value_numeric::DOUBLE FROM expenditures_quarterly
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'total_expenditures_per_capita' AND column_variant = 'national_assignable_ffs'
        ORDER BY column_label NOT ILIKE '%12-month%', column_label, value_numeric DESC NULLS LAST
        LIMIT 1) AS national_current_expenditure_per_capita,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_regional
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'regional_expenditure' AND period_type = 'benchmark_year_3'
       ) AS regional_base_expenditure_per_capita,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_regional
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'regional_expenditure' AND quarter_num = p.reported_quarter
       ) AS regional_current_expenditure_per_capita,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_regional
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'national_weight' AND quarter_num = p.reported_quarter) AS national_weight,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_regional
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'regional_weight' AND quarter_num = p.reported_quarter) AS regional_weight,
       (SELECT max(value_numeric)::DOUBLE FROM benchmark_acpt
        WHERE aco_id = p.aco_id AND file_path = benchmark_file_path AND enrollment_type = cohort
          AND section_code = 'F' AND py_label = acpt_performance_year_label
       ) AS accountable_care_prospective_trend,
       (SELECT max(value_numeric)::DOUBLE FROM benchmark_historical
        WHERE aco_id = p.aco_id AND file_path = benchmark_file_path AND enrollment_type = cohort
          AND section_code = 'L' AND by_label = 'Benchmark') AS historical_benchmark_expenditure,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_quarterly
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = cohort
          AND metric = 'person_years' AND column_variant = 'aco_specific') AS person_years,
       (SELECT max(value_numeric)::DOUBLE FROM expenditures_quarterly
        WHERE aco_id = p.aco_id AND file_path = quarterly_file_path AND enrollment_type = 'total'
          AND metric = 'person_years' AND column_variant = 'aco_specific') AS total_person_years
FROM (
    SELECT *, unnest(['esrd', 'disabled', 'aged_dual', 'aged_non_dual']) AS cohort,
           (SELECT max(r.quarter_num) FROM expenditures_regional r
            WHERE r.aco_id = b.aco_id AND r.file_path = b.quarterly_file_path
              AND metric = 'regional_expenditure' AND value_numeric IS NOT NULL) AS reported_quarter
    FROM benchmark_pairings b
) p
