SELECT * FROM $history_from_changes
