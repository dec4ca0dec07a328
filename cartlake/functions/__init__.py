"""Column expressions for money, time, JSON and CSV text. All run natively in the JVM, without Python UDFs."""
