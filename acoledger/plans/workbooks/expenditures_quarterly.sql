-- uses: ranked_cells
SELECT aco_id, performance_year, submission_id, file_date, submission_rank, is_latest_submission,
       period, if(regexp_full_match(period, '(?s)....Q[1-4]'), period[6], NULL)::INTEGER AS quarter_num,
       metric, COLUMNS('^enrollment_type'), column_label, column_variant,
       section_label, row_label, value_text, value_numeric, file_path, directory_name, file_name, row_num
FROM ranked_cells WHERE sheet = 'qexpu_table_1'
