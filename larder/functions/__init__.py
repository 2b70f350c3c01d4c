"""Column expressions: lexicons, text cleaning, phrase parsing and decision rules."""
