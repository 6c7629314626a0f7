"""Jobs: each reads the tables of a data folder and runs the operators end to end."""
