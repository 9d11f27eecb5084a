"""Column expressions and distributed ordered scans used by the operators."""
