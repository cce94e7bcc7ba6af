-- Each file's lines by the first kind that applies.
SELECT batch_date, file_name, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (is_malformed) AS malformed_lines,
       count(*) FILTER (NOT is_valid AND NOT is_blank AND NOT is_malformed) AS quarantined_lines,
       count(*) FILTER (is_valid) AS valid_lines
FROM (SELECT *, shipment_id IS NOT NULL AND hub_code IS NOT NULL AND coalesce(weight_kg > 0, true) AS is_valid
      FROM $decoded_lines)
GROUP BY ALL
