SELECT dataset, entity_id, line_id, count(*) AS rejected_rows, max(arrival_time) AS last_arrival,
       array_to_string(list_sort(list_distinct(flatten(list(broken)))), ',') AS broken_rules
FROM (SELECT *, [o.name FOR o IN outcomes IF o.action <> 'warn' AND o.met IS NOT TRUE] AS broken FROM rule_outcomes)
WHERE entity_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING min(len(broken)) > 0
