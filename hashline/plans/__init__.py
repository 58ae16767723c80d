"""Jobs that read the input tables and run the operators end to end."""
