-- uses: ranked_cells
SELECT aco_id, performance_year, submission_id, file_date, submission_rank, is_latest_submission,
       section_code, COLUMNS('^enrollment_type'), column_label,
       if(regexp_full_match(heading, 'PY[1-5]'), heading, NULL) AS py_label,
       py_label[3]::INTEGER AS py_number,
       section_label, row_label, value_text, value_numeric, file_path, directory_name, file_name, row_num
FROM ranked_cells WHERE sheet = 'bnmrk_table_6'
