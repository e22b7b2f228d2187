-- uses: id_to_person
SELECT * FROM (
    SELECT bene_mbi_id FROM settlement_population UNION SELECT current_bene_mbi_id FROM assignment_months
) LEFT JOIN id_to_person USING (bene_mbi_id)
WHERE bene_mbi_id IS NOT NULL
