"""Column expressions: cleaning, parsing, validation and distribution tails."""
