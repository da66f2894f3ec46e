"""Scalar expression builders. Functions take and return Spark SQL strings for ``selectExpr`` and ``where``."""
