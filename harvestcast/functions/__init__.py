"""Column expressions: typed values, JSON, label text, daily series and tree scoring."""
