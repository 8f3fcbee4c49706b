SELECT * FROM $asof_join_inner
