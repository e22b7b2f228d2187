-- uses: settlement_values, settlement_field_map
SELECT aco_id, performance_year, file_path, is_preferred_submission, row_num,
       table_code, v.section_key, row_kind, enrollment_type, column_key,
       fact, field_name, field_kind, value_text, value_numeric, is_placeholder
FROM settlement_values v
JOIN settlement_field_map m USING (table_code, row_kind, enrollment_type, column_key)
WHERE coalesce(v.section_key, '') = coalesce(m.section_key, '')
