WITH runs AS (
  SELECT replication_id, max(mapping_id) AS mapping_id, max(created_at) AS created_at, max(cols) AS cols
  FROM run_events WHERE cols IS NOT NULL GROUP BY replication_id),
p AS (
  SELECT *, lag(cols) OVER (PARTITION BY mapping_id ORDER BY created_at) AS prev FROM runs)
SELECT replication_id, mapping_id, created_at,
       list_sort(list_distinct(list_filter(cols, lambda x: NOT list_contains(prev, x)))) AS added,
       list_sort(list_distinct(list_filter(prev, lambda x: NOT list_contains(cols, x)))) AS removed
FROM p
WHERE prev IS NOT NULL
  AND (len(list_filter(cols, lambda x: NOT list_contains(prev, x))) > 0
       OR len(list_filter(prev, lambda x: NOT list_contains(cols, x))) > 0)
