-- Every line that is not blank, decoded if it is sound.
SELECT * EXCLUDE (is_blank) FROM $decoded_lines WHERE NOT is_blank
