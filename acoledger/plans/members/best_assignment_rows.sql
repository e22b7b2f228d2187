-- uses: id_to_person, assignment_packages
SELECT aco_id, person_id, bene_member_month AS year_month, bene_mbi_id AS alr_bene_mbi_id,
       mbi_crosswalk_source, file_name AS alr_file_name, file_date AS alr_file_date, is_assigned,
       enroll_flag, score_column_type, risk_score,
       CASE WHEN score_column_type IS NOT NULL THEN 'assignment_list_type_score'
            WHEN risk_score IS NOT NULL THEN 'assignment_list_monthly_score' END AS risk_score_source,
       new_enrollee, assignment_type, hcc_version
FROM (
    SELECT *,
           is_pinned AND starts_with(bene_member_month, printf('%04d', report_year)) AS is_assigned,
           {flag_cohort:list_position([esrd_score IS NULL, dis_score IS NULL, agdu_score IS NULL,
                                       agnd_score IS NULL], false)} AS score_column_type,
           list_position(['01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12'],
                         bene_member_month[5:6]) AS month_number,
           list_value(*COLUMNS('^bene_rsk_r_scre')) AS by_month,
           coalesce(esrd_score, dis_score, agdu_score, agnd_score, by_month[month_number]) AS risk_score
    FROM assignment_months
    JOIN assignment_packages USING (aco_id, file_name)
    JOIN id_to_person ON bene_mbi_id = current_bene_mbi_id
    WHERE bene_member_month IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY aco_id, person_id, bene_member_month
    ORDER BY is_assigned DESC, file_date DESC, mbi_crosswalk_source = 'direct' DESC, file_name DESC,
             bene_mbi_id DESC, enroll_flag DESC, risk_score DESC, assignment_type DESC,
             new_enrollee DESC, hcc_version DESC,
             esrd_score DESC, dis_score DESC, agdu_score DESC, agnd_score DESC) = 1
