"""Dataset jobs and reports: cleaning, the gold report, city history, quality, analytics and the daily load."""
