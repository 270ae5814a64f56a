"""Column expressions for money, dates and rounding. All of them run inside the JVM."""
