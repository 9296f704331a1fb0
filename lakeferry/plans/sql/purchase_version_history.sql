-- Of the rows of one id and change time the greatest stays; each then holds until the next change.
WITH v AS (
  SELECT id, mobile_number, transaction_id, created_at, platform, course_id_purchased, gateway, bank_id,
       payment_method, status_id, ip, updated_at
  FROM (SELECT *, row_number() OVER (
               PARTITION BY id, updated_at
               ORDER BY status_id DESC NULLS LAST, transaction_id DESC NULLS LAST,
               mobile_number DESC NULLS LAST, created_at DESC NULLS LAST, platform DESC NULLS LAST,
               course_id_purchased DESC NULLS LAST, gateway DESC NULLS LAST, bank_id DESC NULLS LAST,
               payment_method DESC NULLS LAST, ip DESC NULLS LAST) AS rn
        FROM purchase_log)
  WHERE rn = 1)
SELECT *, lead(updated_at) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
