-- The whole images with a digit as label. The first six sevenths are for training.
SELECT
    image_id, pixels, label::INT AS label,
    if(row_number() OVER (ORDER BY image_id) <= count(*) OVER () * 6 // 7, 'train', 'test') AS split
FROM $whole_images
WHERE regexp_full_match(label, '[0-9]')
