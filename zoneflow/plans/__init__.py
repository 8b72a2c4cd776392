"""End-to-end batch jobs, one function per question, each taking ``(spark, root)``.

``<job>.sql`` files beside the modules state what a job returns in plain SQL
over the raw tables, for checking it with DuckDB (see :mod:`zoneflow.plans.sql`).
"""
