-- A real day written YYYYMMDD, else null.
CASE WHEN regexp_full_match($1, '[0-9]{8}') AND $1 >= '0001'
     THEN try_strptime($1, '%Y%m%d')::DATE END
