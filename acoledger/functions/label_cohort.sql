-- The cohort that a row label spells, else null.
CASE upper(trim($1, ' '))
    WHEN 'ESRD' THEN 'esrd' WHEN 'END STAGE RENAL DISEASE' THEN 'esrd'
    WHEN 'DISABLED' THEN 'disabled' WHEN 'AGED/DUAL' THEN 'aged_dual'
    WHEN 'AGED/NON-DUAL' THEN 'aged_non_dual' WHEN 'AGED/DISABLED' THEN 'aged_disabled'
    WHEN 'TOTAL' THEN 'total' END
