SELECT unnest(['object', 'array']) AS line_form, * FROM raw_encounters
