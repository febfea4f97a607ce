"""Spark SQL expression builders shared by the operators. None of them triggers a Spark job.

They take and return SQL strings, so an expression reaches the JVM in one call. Building it from
``Column`` objects would take a dozen calls for every operator in the expression.
"""
