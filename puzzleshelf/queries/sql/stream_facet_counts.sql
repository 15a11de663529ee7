SELECT super_category, facet, facet_value, count(DISTINCT puzzle_id) AS n_puzzles
FROM (SELECT super_category, puzzle_id, 'Setter' AS facet, unnest(setters) AS facet_value
      FROM accepted
      UNION ALL SELECT super_category, puzzle_id, 'Constraints', unnest(subtypes) FROM accepted)
WHERE puzzle_id IS NOT NULL AND super_category IN ('Sudoku', 'Crossword', 'Pencil Puzzles')
GROUP BY ALL
