"""Column expressions: everything here returns a ``Column`` built from Spark
built-ins, so it stays inside whole-stage code generation."""
