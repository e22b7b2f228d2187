-- The cohort of an enrollment flag.
CASE $1 WHEN 1 THEN 'esrd' WHEN 2 THEN 'disabled' WHEN 3 THEN 'aged_dual' WHEN 4 THEN 'aged_non_dual' END
