"""Column expressions. All are composed of Spark built-ins and run inside the JVM."""
