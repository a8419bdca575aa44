SELECT dataset, lookup_name, raw_value, count(*) AS trips
FROM ${quality/lookup_values}
WHERE matches = 0
GROUP BY ALL
