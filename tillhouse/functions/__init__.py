"""Column expressions shared by the models: hash keys, safe division and calendar logic."""
