-- uses: ranked_cells
SELECT aco_id, performance_year, submission_id, file_date, submission_rank, is_latest_submission,
       benchmark_year,
       if(benchmark_year IS NULL, NULL, 'BY' || (4 - dense_rank() OVER newest)) AS benchmark_year_label,
       metric, COLUMNS('^enrollment_type'), column_label, column_variant,
       section_label, row_label, value_text, value_numeric, file_path, directory_name, file_name, row_num
FROM ranked_cells WHERE sheet = 'aexpu_table_1'
WINDOW newest AS (
    PARTITION BY aco_id, performance_year, submission_id ORDER BY benchmark_year DESC NULLS LAST)
