"""Ready-made jobs, one per named query, over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads ``yellow_trips``,
``trip_lines`` or ``cell_tallies`` from that folder and returns a DataFrame.
Many have a DuckDB ``.sql`` file of the same name beside them that states
what they return, as an independent check.
"""
