-- uses: newest_reports
WITH knots AS (
    SELECT unnest([500, 1000, 3000, 5000, 6000, 7000, 8000, 9000, 10000, 15000, 20000, 50000, 60000]) AS x,
           unnest([.122, .087, .050, .039, .036, .034, .032, .031, .030, .027, .025, .022, .020])::DOUBLE AS y
),
slopes AS (
    SELECT x, y, lead(x) OVER (ORDER BY x) - 1 AS last_x, lead(y) OVER (ORDER BY x) AS last_y FROM knots
),
counted AS (
    SELECT *, (SELECT max(value_numeric) FROM expenditures_quarterly
               WHERE aco_id = r.aco_id AND file_path = quarterly_file_path
                 AND column_variant = 'aco_specific' AND metric = 'total_assigned_beneficiaries') AS heads
    FROM newest_reports r
)
SELECT aco_id, performance_year, period, heads::DOUBLE AS assigned_beneficiaries, aco_track,
       coalesce(msr_type, 'Variable') AS msr_type, fixed_msr_rate::DOUBLE AS fixed_msr_rate,
       CASE WHEN heads >= 5000 AND msr_type = 'Fixed' AND fixed_msr_rate IS NOT NULL THEN 'fixed'
            WHEN heads IS NOT NULL THEN 'variable' END AS msr_basis_applied,
       CASE WHEN msr_basis_applied = 'fixed' THEN fixed_msr_rate::DOUBLE
            WHEN heads < 500 THEN .122 WHEN heads >= 60000 THEN .020
            ELSE y + (last_y - y) * (floor(heads) - x) / (last_x - x) END AS estimated_msr
FROM counted
LEFT JOIN aco_agreements USING (aco_id, performance_year)
LEFT JOIN slopes ON floor(heads) BETWEEN x AND last_x
