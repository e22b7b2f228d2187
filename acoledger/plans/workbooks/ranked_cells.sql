-- uses: stage_workbook_cells, cohort_names
-- Every column that any of the six cell tables derives, for the sheets that they read.
SELECT *, submission_rank = 1 AS is_latest_submission
FROM (
    SELECT *,
           upper(trim(section_label, ' ')) AS title,
           upper(trim(column_label, ' ')) AS heading,
           dense_rank() OVER (
               PARTITION BY sheet, aco_id, performance_year,
                            CASE sheet[1] WHEN 'a' THEN benchmark_year::VARCHAR WHEN 'q' THEN period END
               ORDER BY file_date DESC NULLS LAST, submission_id DESC, file_path DESC
           )::INTEGER AS submission_rank,
           CASE WHEN sheet NOT LIKE '_expu_table_1'
                THEN coalesce({label_cohort:row_label}, if(row_label = section_label, 'total', 'unmapped'))
                WHEN contains(title, 'ENROLLMENT TYPE')
                THEN coalesce({label_cohort:row_label}, 'unmapped') END AS enrollment_type,
           CASE if(title <> '', title, '#' || upper(trim(row_label, ' ')))
               WHEN '#TOTAL ASSIGNED BENEFICIARIES' THEN 'total_assigned_beneficiaries'
               WHEN '#NUMBER OF ACOS' THEN 'number_of_acos'
               WHEN 'TOTAL EXPENDITURES BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE'
                   THEN 'total_expenditures_per_capita'
               WHEN 'PERSON YEARS BY ASSIGNED BENEFICIARY MEDICARE ENROLLMENT TYPE' THEN 'person_years'
               WHEN 'COMPONENT EXPENDITURES PER ASSIGNED BENEFICIARY'
                   THEN 'component_expenditures_per_beneficiary'
               WHEN 'ADDITIONAL UTILIZATION RATES (PER 1,000 PERSON YEARS)'
                   THEN 'additional_utilization_rates'
               WHEN 'ASSIGNED BENEFICIARIES WITH NON-CLAIMS BASED PAYMENTS'
                   THEN 'non_claims_based_payments'
               WHEN 'ASSIGNED BENEFICIARIES WHO DECLINED DATA SHARING' THEN 'declined_data_sharing'
               ELSE 'unmapped' END AS metric,
           CASE WHEN heading IN ('ACO-SPECIFIC', 'ALL MSSP ACOS') THEN translate(lower(heading), '- ', '__')
                WHEN starts_with(heading, 'NATIONAL ASSIGNABLE FFS') THEN 'national_assignable_ffs'
                ELSE 'unmapped' END AS column_variant
    FROM stage_workbook_cells
    WHERE regexp_full_match(sheet, 'bnmrk_table_[126]|qexpu_table_[12]')
       OR (sheet = 'aexpu_table_1' AND NOT starts_with(submission_id, 'STLMT.'))
) LEFT JOIN cohort_names USING (enrollment_type)
