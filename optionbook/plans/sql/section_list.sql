SELECT * FROM (VALUES
    (1, 'equity', 'Symbol', 'Last Price'),
    (2, 'short_calls', 'SC Symbol', 'SC Current Ask'),
    (3, 'short_puts', 'SP Symbol', 'SP Current Ask'),
    (4, 'long_calls', 'LC Symbol', 'LC Contract Value'),
    (5, 'long_puts', 'LP Symbol', 'LP Contract Value')) AS s(section_no, section_key, symbol_column, target_column)
