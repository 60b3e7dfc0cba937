SELECT * REPLACE (amount::DOUBLE AS amount) FROM merged_lines
