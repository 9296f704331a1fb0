SELECT count(*) AS row_count,
       coalesce(sum(CASE WHEN regexp_full_match(id, '\s*[0-9]+\s*') THEN TRY_CAST(trim(id) AS DECIMAL(38,0)) END), 0)::DECIMAL(38,0) AS id_sum,
       count(*) FILTER (WHERE NOT regexp_full_match(id, '\s*[0-9]+\s*') OR id IS NULL)::BIGINT AS non_numeric_ids
FROM user_file_rows
