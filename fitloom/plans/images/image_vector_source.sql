SELECT
    image_id, split, label,
    row_number() OVER (PARTITION BY split ORDER BY label, image_id) - 1 AS pos,
    [1::FLOAT] || [(x::DOUBLE / 255)::FLOAT FOR x IN pixels] AS features,
    (list_position(pixels, list_max(pixels)) - 1) // 28 AS brightest_row,
    (list_position(pixels, list_max(pixels)) - 1) % 28 AS brightest_col
FROM $split_digits
