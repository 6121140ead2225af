"""Column expressions for deterministic random values, UTC date arithmetic, nested structs and strict JSON parsing."""
