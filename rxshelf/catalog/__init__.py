"""Medicine catalog cleaning, comparison, search and duplicate detection."""
