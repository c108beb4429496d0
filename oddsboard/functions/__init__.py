"""Column expressions shared by the operators: odds maths, names, text and time."""
