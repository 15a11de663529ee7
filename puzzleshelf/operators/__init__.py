"""Generic DataFrame operators, parameterized by column name and free of puzzle-specific logic."""
