"""Column expressions shared by the analyses. All of them run in the JVM."""
