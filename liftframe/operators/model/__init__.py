"""Transform raw tables into one outcome row per assignment, and summarise those rows."""
