"""Column expressions and name rules shared by the operators (all JVM-side built-ins)."""
