-- The trigger table written over an earlier one.
SELECT * FROM trigger_raw
