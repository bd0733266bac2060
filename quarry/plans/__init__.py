"""Query plans: each public function takes ``(spark, root)`` where ``root`` is
the folder holding the input tables, and returns a DataFrame."""
