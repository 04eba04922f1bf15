"""Column expressions: wall-clock arithmetic, money, classification and display labels."""
