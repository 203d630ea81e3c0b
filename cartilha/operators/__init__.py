"""Generic DataFrame operators, parameterised by column name, with no literacy-specific logic."""
