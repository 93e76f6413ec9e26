"""Batch jobs, grouped by subject area.

Each module has two layers. DataFrame transformations hold the logic and are independent of the data
source. The job entry points below them take ``(spark, data_dir, ...)``, read the input tables and,
if they accept an ``out_dir``, write the result. The adjacent ``sql`` folder expresses results in
plain SQL.
"""
