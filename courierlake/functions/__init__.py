"""Column expressions: text clean-up, status vocabularies, time parsing, values, payloads."""
