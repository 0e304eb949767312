"""shoplens: e-commerce sales analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading the shop's tables, raw CSV drops and writing report files;
* ``functions`` - column expressions shared by the operators (parsing, money, calendar);
* ``operators`` - DataFrame-in, DataFrame-out building blocks (reports, segments,
  co-purchase analysis, forecasting, data quality, privacy);
* ``plans``     - runnable jobs that read the tables from a folder and apply operators;
* ``streaming`` - Structured Streaming versions of the ingest and click-stream jobs.

Importing the package starts no Spark session and runs nothing.
"""

__version__ = "0.1.0"
