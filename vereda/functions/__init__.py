"""Column expressions: sentiment labelers, amount cleaning, text checks, seeded draws."""
