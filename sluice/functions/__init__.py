"""Column expressions shared by the jobs: string splitting and slicing, strict
number parsing, JSON payloads and epoch-time windows.  All are built-in Spark
expressions, so they run inside whole-stage code generation."""
