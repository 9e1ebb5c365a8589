"""Jobs composed from the operators: the warehouse refresh, the reminder
run and seeding, plus per-query entry points over a folder of tables."""
