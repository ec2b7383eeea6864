"""Column expressions shared by the operators: time-of-day parsing, zone names, poll validity."""
