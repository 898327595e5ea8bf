"""Column expressions: text cleaning, date parsing and census arithmetic."""
