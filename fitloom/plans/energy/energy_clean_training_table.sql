SELECT *
FROM $energy_training_table
WHERE reading_id IN (SELECT reading_id FROM $energy_zero_cleanup WHERE verdict = 'kept')
