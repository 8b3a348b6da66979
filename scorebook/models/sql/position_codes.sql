-- The nine fielding positions with their scorecard codes.
SELECT * FROM (VALUES
    ('Pitcher', 'P'), ('Catcher', 'C'), ('First Base', '1B'), ('Second Base', '2B'), ('Third Base', '3B'),
    ('Shortstop', 'SS'), ('Left Field', 'LF'), ('Center Field', 'CF'), ('Right Field', 'RF')
) AS codes(position, code)
