"""Column expressions shared by every plan. All of them run inside the JVM."""
