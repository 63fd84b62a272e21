"""Column expressions: session file names, lake paths, typed durations."""
