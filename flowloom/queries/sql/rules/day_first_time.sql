-- The time in the stripped text "written".
CASE WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     THEN try_strptime(written, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S'])
     WHEN regexp_full_match(written, '(?i)\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [ap]m')
     THEN try_strptime(upper(written), '%d/%m/%Y %I:%M:%S %p') END
