-- uses: stage_workbook_cells
WITH issues AS (
    SELECT aco_id, performance_year, sheet, if(sheet LIKE 'bnmrk%', NULL, period) AS series_period,
           upper(trim(COLUMNS('^(section_code|section_label|row_label|column_group_label|column_label)$'), ' ')),
           value_numeric,
           dense_rank() OVER (PARTITION BY aco_id, performance_year, sheet, series_period
                              ORDER BY file_date DESC, submission_id DESC, file_path DESC) AS issue
    FROM stage_workbook_cells WHERE NOT starts_with(submission_id, 'STLMT.')
)
SELECT * EXCLUDE (in_new, in_old),
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN old_value IS DISTINCT FROM new_value THEN 'changed' END AS change_kind
FROM (
    SELECT * EXCLUDE (value_numeric, issue), bool_or(issue = 1) AS in_new, bool_or(issue = 2) AS in_old,
           max(value_numeric) FILTER (issue = 1) AS new_value, max(value_numeric) FILTER (issue = 2) AS old_value
    FROM (
        FROM issues WHERE issue <= 2
        QUALIFY max(issue) OVER (PARTITION BY aco_id, performance_year, sheet, series_period) = 2
    )
    GROUP BY ALL
)
WHERE change_kind IS NOT NULL
