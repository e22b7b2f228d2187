-- uses: stage_mbi_xref
WITH people AS (SELECT DISTINCT person_id FROM member_months),
routes AS (
    SELECT person_id AS bene_mbi_id, person_id, 'direct' AS mbi_crosswalk_source, 1 AS trust FROM people
    UNION ALL
    SELECT prvs_num, max(crnt_num), 'cclf_beneficiary_xref', 2 FROM claims_mbi_xref GROUP BY prvs_num
    UNION ALL (
        SELECT DISTINCT ON (previous_bene_mbi)
               previous_bene_mbi, current_bene_mbi, 'excluded_beneficiary_mbi_xref', 3
        FROM stage_mbi_xref WHERE current_bene_mbi IS NOT NULL
        ORDER BY performance_year DESC, report_month DESC, file_date DESC, file_path DESC,
                 current_bene_mbi DESC
    )
)
SELECT DISTINCT ON (bene_mbi_id) bene_mbi_id, person_id, mbi_crosswalk_source
FROM routes SEMI JOIN people USING (person_id)
WHERE bene_mbi_id IS NOT NULL ORDER BY trust
