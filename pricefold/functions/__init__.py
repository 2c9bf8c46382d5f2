"""Column expressions shared by the operators. All run inside the JVM except
the Unicode normal form, which needs Python's NFKC tables."""
