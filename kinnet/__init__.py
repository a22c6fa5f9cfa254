"""kinnet: substitute and complement product networks on Spark.

The package turns a crawled product catalog, its reviews and its Q&A into a
directed, weighted graph of product relations ("substitute" or "complement")
and answers ranked lookups on it. Every stage is a Spark DataFrame job:

* ``sources``   readers and writers (raw dump lines, tuple text, tables, models)
* ``functions`` column-level helpers (hashing, text rules, the Porter stemmer)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     jobs that read the input tables and chain the operators
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
