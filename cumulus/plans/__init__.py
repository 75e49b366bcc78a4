"""End-to-end jobs.  Each public job takes ``(spark, source)`` where ``source`` is the folder
holding the input tables, and returns a DataFrame; jobs with a result table also take an
optional output location."""
