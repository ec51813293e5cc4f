"""Column expressions for money, bookkeeping rules and raw text parsing. All run inside the JVM."""
