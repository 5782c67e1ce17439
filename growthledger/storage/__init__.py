"""Result storage: shared working folders, tables with atomic writes, and report sheets."""
