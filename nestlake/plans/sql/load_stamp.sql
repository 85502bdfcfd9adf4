-- Triggers stamped with the run time.
SELECT id AS evol_trigger_id, name AS evol_trigger_name, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS dtinsert FROM trigger_raw
