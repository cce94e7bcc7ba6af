-- The batch dates of `kept` whose rows can all be stored and give no hub two cities.
SELECT batch_date
FROM kept
GROUP BY batch_date
HAVING bool_and(is_storable) AND count(DISTINCT hub_code) = count(DISTINCT (hub_code, hub_city))
