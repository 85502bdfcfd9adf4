-- Trigger ids and names.
SELECT id AS evol_trigger_id, name AS evol_trigger_name FROM trigger_raw
