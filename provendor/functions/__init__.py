"""Column functions shared by the operators: arithmetic helpers and procurement metric definitions."""
