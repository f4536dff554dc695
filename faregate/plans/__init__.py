"""Jobs: loads, validation runs, landing, export and the daily pipeline."""
