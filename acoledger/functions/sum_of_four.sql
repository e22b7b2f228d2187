-- A sum over the four cohorts that is null if any term is.
CASE WHEN count($1) = 4 THEN sum($1) END
