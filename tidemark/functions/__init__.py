"""Column expressions: text cleaning, typing of staged text, report rendering."""
