"""Column expressions that perform no I/O and run entirely in the JVM."""
