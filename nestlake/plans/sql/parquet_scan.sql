-- The raw type table.
SELECT * FROM type_raw
