SELECT id AS id_text,
       CASE WHEN regexp_full_match(id, '\s*[0-9]+\s*') THEN TRY_CAST(trim(id) AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(created_at AS DATE) END AS created_on,
       CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(dob AS DATE) END AS dob,
       CASE WHEN regexp_full_match(trim(mobile_number), '[0-9]+') THEN TRY_CAST(trim(mobile_number) AS BIGINT) END AS mobile_number,
       CASE WHEN (CASE WHEN regexp_full_match(id, '\s*[0-9]+\s*') THEN TRY_CAST(trim(id) AS BIGINT) END) IS NULL THEN 'bad_id'
            WHEN (CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(created_at AS DATE) END) IS NULL THEN 'bad_created_at'
       END AS reason
FROM user_file_rows
