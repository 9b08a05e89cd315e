"""Column expressions shared by the operators: money arithmetic, dates, bands, text."""
