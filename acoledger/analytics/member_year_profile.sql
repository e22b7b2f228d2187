-- uses: id_to_person
SELECT person_id, year_nbr, covered_months, medical_paid,
       coalesce(payments, 0) AS payment_count, coalesce(paid, 0) AS non_claims_paid,
       e.person_id IS NOT NULL AS was_excluded, r.person_id IS NOT NULL AS on_quality_roster
FROM (
    SELECT person_id, year_nbr, count(DISTINCT year_month) AS covered_months,
           coalesce(sum(medical_paid), 0) AS medical_paid
    FROM member_months GROUP BY ALL
)
LEFT JOIN (
    SELECT person_id, pymtstdt[7:] AS year_nbr, count(amount) AS payments, sum(round(amount, 2)) AS paid
    FROM (SELECT DISTINCT *, {number:replace(payamt, ',', '')} AS amount FROM non_claims_payments)
    JOIN id_to_person ON bene_mbi_id = mbi
    WHERE pymtfinal = 'Y' AND regexp_full_match(pymtstdt, '\d\d/\d\d/\d{4}')
      AND try_strptime(pymtstdt, '%m/%d/%Y') IS NOT NULL
    GROUP BY ALL
) USING (person_id, year_nbr)
LEFT JOIN (
    SELECT DISTINCT person_id, performanceyear AS year_nbr
    FROM beneficiary_exclusions JOIN id_to_person ON bene_mbi_id = mbi
) e USING (person_id, year_nbr)
LEFT JOIN (
    SELECT DISTINCT person_id, period[:4] AS year_nbr FROM quality_rosters JOIN id_to_person USING (bene_mbi_id)
) r USING (person_id, year_nbr)
