"""Column helpers shared by the operators: map attributes, name tokens and exact ranks."""
