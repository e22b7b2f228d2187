SELECT mbi, progid, pymtfinal, file_path,
       {number:payamt} AS amount_plain,
       {number:replace(payamt, ',', '')} AS amount,
       round(amount, 2)::DECIMAL(38, 2) AS amount_money,
       {compact_day:dob} AS dob,
       CASE WHEN regexp_full_match(pymtstdt, '\d\d/\d\d/\d{4}')
            THEN try_strptime(pymtstdt, '%m/%d/%Y')::DATE END AS pymtstdt,
       CASE WHEN regexp_full_match(pymtenddt, '\d\d/\d\d/\d{4}')
            THEN try_strptime(pymtenddt, '%m/%d/%Y')::DATE END AS pymtenddt,
       CASE WHEN regexp_full_match(pymtdt, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(pymtdt, '%Y-%m-%d %H:%M:%S')::DATE END AS pymtdt,
       {day:file_date} AS file_date
FROM non_claims_payments
