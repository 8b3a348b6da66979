"""Column expressions. Scalar expressions are Spark SQL strings so catalog views and DataFrame jobs can share them."""
