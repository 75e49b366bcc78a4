"""Column expressions shared by the operators: calendar labels, validation rules and
least-squares moment sums.  All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation."""
