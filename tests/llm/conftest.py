"""The corpus tests share the suite's session and table folders."""
