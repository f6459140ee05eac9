"""Column expressions shared by the operators: units, zones and labels."""
