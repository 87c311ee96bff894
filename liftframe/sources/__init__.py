"""I/O for input tables, data exchange files, temporary storage and persisted state."""
