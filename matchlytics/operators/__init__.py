"""Generic DataFrame operators, parameterised by column name and free of game-specific logic.

Each operator stays parallel under heavy key skew.
"""
