-- A decimal literal below 1e14, else null.
CASE WHEN regexp_full_match($1, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
     THEN try_cast(regexp_replace($1, '[\s\v]', '', 'g') AS DECIMAL(38, 24)) END
