-- uses: ranked_cells
SELECT *,
       coalesce(quarter_num = max(quarter_num)
           FILTER (metric = 'regional_expenditure' AND value_numeric IS NOT NULL)
           OVER (PARTITION BY file_path), false) AS is_latest_quarter
FROM (
    SELECT aco_id, performance_year, submission_id, file_date, submission_rank, is_latest_submission,
           period, COLUMNS('^enrollment_type'), column_label,
           CASE title WHEN 'REGIONAL EXPENDITURES ($)' THEN 'regional_expenditure'
                      WHEN 'NATIONAL WEIGHT' THEN 'national_weight'
                      WHEN 'REGIONAL WEIGHT' THEN 'regional_weight' ELSE 'unmapped' END AS metric,
           if(regexp_full_match(heading, 'Q[1-4]'), heading[2], NULL)::INTEGER AS quarter_num,
           CASE WHEN quarter_num > 0 THEN 'quarter'
                WHEN heading = 'BENCHMARK YEAR 3' THEN 'benchmark_year_3' ELSE 'unmapped' END AS period_type,
           section_label, row_label, value_text, value_numeric,
           file_path, directory_name, file_name, row_num
    FROM ranked_cells WHERE sheet = 'qexpu_table_2'
)
