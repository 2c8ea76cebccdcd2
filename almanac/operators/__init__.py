"""DataFrame operators: extraction, profiling, type inference and publishing plans."""
