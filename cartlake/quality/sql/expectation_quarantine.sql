SELECT dataset, entity_id, file_name AS source_file, kafka_partition, kafka_offset,
       array_to_string(list_sort([o.name FOR o IN outcomes IF o.action <> 'warn' AND o.met IS NOT TRUE]), ',')
           AS broken_rules
FROM rule_outcomes
WHERE broken_rules <> ''
