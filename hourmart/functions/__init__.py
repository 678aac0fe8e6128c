"""Column expressions shared by the models and reports. All run inside the JVM."""
