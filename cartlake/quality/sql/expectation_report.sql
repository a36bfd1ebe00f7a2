SELECT dataset, outcome.name AS rule_name, outcome.action AS action, count(*) FILTER (outcome.met) AS passed,
       count(*) - passed AS failed
FROM (SELECT dataset, unnest(outcomes) AS outcome FROM rule_outcomes)
GROUP BY 1, 2, 3
