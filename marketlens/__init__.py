"""marketlens: marketplace analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared schemas and readers/writers for the marketplace tables and files
* ``functions`` - column expressions (calendar, geography, text, numeric helpers)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the business jobs; each ``name(spark, tables_dir)`` returns a DataFrame
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
