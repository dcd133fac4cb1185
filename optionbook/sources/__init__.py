"""I/O for tables, file directories, workbooks, dumps and market data providers."""
