"""Column expressions shared by the operators: parsing, scores, display text and calendars."""
