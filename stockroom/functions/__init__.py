"""Column-level rules shared by every operator."""
