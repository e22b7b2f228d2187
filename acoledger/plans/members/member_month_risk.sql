-- uses: best_assignment_rows, eligibility_cohorts
SELECT aco_id, person_id, data_source, year_month,
       a.alr_bene_mbi_id, a.mbi_crosswalk_source, a.is_assigned IS NOT NULL AS is_assigned,
       if(a.new_enrollee IN (0, 1), a.new_enrollee = 1, NULL) AS is_new_enrollee, a.assignment_type,
       coalesce({flag_cohort:listed.enroll_flag}, a.score_column_type, e.enrollment_type)
           AS enrollment_type,
       CASE WHEN listed.enroll_flag BETWEEN 1 AND 4 THEN 'assignment_list_enroll_flag'
            WHEN a.score_column_type IS NOT NULL THEN 'assignment_list_score_column'
            WHEN e.enrollment_type IS NOT NULL THEN 'eligibility_codes' END AS enrollment_type_source,
       a.risk_score, a.risk_score_source, a.hcc_version,
       a.package_year AS alr_delivery_performance_year, a.report_year AS alr_report_year,
       a.alr_file_name, a.alr_file_date
FROM (SELECT DISTINCT aco_id, person_id, data_source, year_month FROM member_months)
LEFT JOIN best_assignment_rows listed USING (aco_id, person_id, year_month)
LEFT JOIN (
    SELECT b.*, package_year, report_year
    FROM best_assignment_rows b
    JOIN assignment_packages p ON p.aco_id = b.aco_id AND file_name = alr_file_name
    WHERE is_assigned
) a USING (aco_id, person_id, year_month)
LEFT JOIN eligibility_cohorts e USING (person_id, data_source, year_month)
