"""Data quality checks for rows that loads would drop, reject or fan out, and for drift in stored history."""
