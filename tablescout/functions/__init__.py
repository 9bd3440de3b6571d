"""Column expressions built from Spark's own functions, so they run inside whole-stage codegen."""
