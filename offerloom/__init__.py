"""Offerloom: a listing catalogue, fair prices and buying leads from marketplace crawls, on Spark.

* ``functions``  column expressions: codes, prices, text, page markup, response XML, CSV fields
* ``operators``  DataFrame transformations built from those expressions
* ``learning``   models trained on the catalogue
* ``sources``    table readers, persisted tables and scratch storage
* ``plans``      batch jobs and reports, each called as ``job(spark, data_dir)``
* ``streaming``  restartable streaming jobs, called the same way
"""

__version__ = "0.1.0"
