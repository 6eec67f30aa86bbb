"""Domain-agnostic DataFrame operators, each designed to tolerate extreme key skew."""
