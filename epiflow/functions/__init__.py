"""Column expressions: pure ``Column -> Column`` building blocks, all JVM-side."""
