"""Where data comes from and goes to: input tables, CSV files, the topic and the warehouse."""
