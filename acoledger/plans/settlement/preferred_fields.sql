-- uses: settlement_field_cells
-- One row per field of each preferred copy.
SELECT aco_id, performance_year, table_code, enrollment_type, lower(field_name) AS field,
       submission_id, is_embargoed, file_path, file_date,
       max(value_numeric) AS number, max(value_text) FILTER (NOT is_placeholder) AS text
FROM settlement_field_cells c
JOIN (
    SELECT DISTINCT aco_id, performance_year AS copy_year, submission_id, is_embargoed, file_path, file_date
    FROM settlement_values WHERE is_preferred_submission
) USING (aco_id, file_path)
WHERE is_preferred_submission AND performance_year IS NOT DISTINCT FROM copy_year
GROUP BY ALL
