"""Column expressions used across the mart; all run inside whole-stage codegen."""
