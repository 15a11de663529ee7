SELECT * FROM sheet_puzzles
