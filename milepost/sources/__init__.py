"""Data sources: stored tables, the city list, landing directories and polled services."""
