-- As when malformed lines are set aside, but only for batches without any.
FROM $transform_salvaged WHERE batch_date NOT IN (SELECT batch_date FROM $decoded_lines WHERE is_malformed)
