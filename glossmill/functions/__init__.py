"""Column expressions for text, token arrays and bracketed parses, all evaluated in the JVM."""
