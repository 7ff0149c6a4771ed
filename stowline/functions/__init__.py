"""Column expressions. Everything here runs inside the JVM and never shuffles."""
