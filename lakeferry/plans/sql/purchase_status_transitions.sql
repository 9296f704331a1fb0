WITH v AS (SELECT DISTINCT * FROM purchase_log),
o AS (
  SELECT id, lower(trim(status_id)) AS s,
         row_number() OVER (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, status_id ASC NULLS FIRST,
                            transaction_id ASC NULLS FIRST) AS n,
         lag(lower(trim(status_id))) OVER (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST,
                            status_id ASC NULLS FIRST, transaction_id ASC NULLS FIRST) AS prev
  FROM v)
SELECT prev AS from_status, s AS to_status, count(*) AS transitions, count(DISTINCT id) AS purchases
FROM o WHERE n > 1 AND prev IS DISTINCT FROM s GROUP BY prev, s
