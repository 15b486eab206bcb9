"""Jobs: each takes ``(spark, root)`` where ``root`` is the folder holding the hospital tables."""
