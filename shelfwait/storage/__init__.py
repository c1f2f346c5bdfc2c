"""Output storage: scratch tables, atomic publications, upserted tables and report sheets."""
